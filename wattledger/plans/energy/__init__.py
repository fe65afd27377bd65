"""Energy estimation from usage and benchmark scores, metering, and reconciliation of the two."""
