"""Build and maintain the clean lake: a year of lightly cleaned trips as partitioned Parquet."""
