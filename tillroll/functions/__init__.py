"""Shared column expressions for JSON conversions and scalar transformations."""
