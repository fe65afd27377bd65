"""Machine learning jobs. Results are deterministic for a given input."""
