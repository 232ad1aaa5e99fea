"""Column expressions for time, numbers, text and JSON. All of them run inside the JVM."""
