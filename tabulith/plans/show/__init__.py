"""Data warehouse for a sketch show: staging, star schema, data products and dashboard reports."""
