"""LLM enrichment of staged tables, with change history tracking."""
