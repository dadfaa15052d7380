"""Data quality checks to run on raw tables before analysis."""
