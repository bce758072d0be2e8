"""Readers and writers for Parquet tables, CSV files, downloaded exports and updatable tables."""
