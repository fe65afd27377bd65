"""Usage log processing: cleaning, record versioning, freshness, trends and user metrics."""
