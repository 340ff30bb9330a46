"""Reports on twice-daily serving replica statistics; resent reports are not deduplicated."""
