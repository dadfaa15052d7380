"""Tabulith provides Spark pipelines that turn raw tables into analytics and models."""

__version__ = "0.1.0"
