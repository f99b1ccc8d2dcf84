"""Service-request analytics on Spark: ingest, validate, classify, serve and monitor."""

__version__ = "0.1.0"
