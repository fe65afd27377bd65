"""Structured Streaming jobs that keep stored tables up to date as data arrives.

Late data is never dropped, so there are no watermarks. Job state is kept in one of two places.
State that grows only with the number of dates or aliases uses Spark's own aggregation state. State
with one entry per record is a Parquet table in the job's store, where it needs no executor memory
and each micro-batch reads only the part that it affects.
"""
