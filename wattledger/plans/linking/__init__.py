"""Joins from usage to benchmark scores by model name, and match quality metrics."""
