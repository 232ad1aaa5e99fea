"""Reports on song plays, listeners and activity over time."""
