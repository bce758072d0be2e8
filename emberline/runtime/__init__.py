"""Spark session utilities shared across the library."""
