"""Data quality checks, profiling and audits for the raw trips and the star schema."""
