"""Enrich AI model usage with energy benchmarks and meter readings using Spark."""

__version__ = "0.1.0"
