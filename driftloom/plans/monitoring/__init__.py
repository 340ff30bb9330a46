"""Quality and drift monitoring for production models."""
