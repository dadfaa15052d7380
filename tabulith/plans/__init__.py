"""End-to-end jobs, one package per dataset.

Jobs take DataFrames, paths and warehouses from the caller. For jobs whose input is in a dataset folder, the package's
`queries` module provides the entry points, and its `sql` module provides independent DuckDB reference queries.
"""
