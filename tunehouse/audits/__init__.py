"""Data quality audits for raw data, staging tables and the star schema. They report issues and never modify tables."""
