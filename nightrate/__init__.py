"""Price analytics and price models for short-stay rental listings, on Apache Spark."""

__version__ = "0.1.0"
