"""Analytics for streams of changes to collaboratively edited sites, on Apache Spark."""

__version__ = "0.1.0"
