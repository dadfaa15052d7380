"""Readers and writers for Parquet tables, CSV, JSON documents, relational databases, time series and images."""
