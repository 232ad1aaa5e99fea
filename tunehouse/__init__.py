"""A star-schema warehouse and listening analytics for a music service, on Apache Spark."""

__version__ = "0.1.0"
