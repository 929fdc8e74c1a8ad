"""Ingest, validate and analyse scanned retail receipts with Apache Spark."""

__version__ = "0.1.0"
