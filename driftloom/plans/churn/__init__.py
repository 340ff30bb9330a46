"""Feature engineering, analysis and model training for subscriber churn."""
