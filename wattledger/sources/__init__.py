"""Readers for warehouse tables, raw CSV files and monthly benchmark snapshots."""
