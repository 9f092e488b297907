"""Jobs that ingest monthly files into the data lake, the warehouse or a relational database."""
