"""Ingestion, modelling, data quality and reporting for taxi trip records on Apache Spark."""
