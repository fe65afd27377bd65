"""Sinks that write atomically, so an interrupted or rerun job never exposes partial results."""
