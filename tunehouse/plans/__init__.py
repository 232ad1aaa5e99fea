"""Warehouse jobs: star schema builds, refreshes, and incremental updates between refreshes."""
