"""Operators that turn raw text into training data for language models.

Document operators read ``doc_id`` (an integer) and ``text``; other columns are ignored or passed
through. Null text is treated as empty. Words are delimited by ASCII whitespace (space and the
control characters from tab to carriage return). ``jobs`` applies each operator to a raw table.
"""
