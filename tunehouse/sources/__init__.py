"""Ingestion: reading, parsing and validating raw JSON files, and loading them into staging."""
