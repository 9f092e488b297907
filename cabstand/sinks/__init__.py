"""Writers for Parquet folders, catalog tables, CSV files and relational databases.

Parquet writers keep the input layout; set it with :func:`cabstand.sinks.parquet.cluster_for_write`.
"""
