"""Readers for trip tables, monthly CSV and Parquet files, lookups and JSON documents."""
