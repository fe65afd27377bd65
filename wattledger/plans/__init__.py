"""Batch jobs over the warehouse tables, organized by domain.

In each package, ``queries`` binds the jobs to a warehouse location. The other modules accept
DataFrames from any source. Each ``.sql`` file specifies the result of the query of the same name.
"""
