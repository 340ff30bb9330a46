"""Loan pipelines that turn source files and raw exports into validated features."""
