"""Jobs that publish and maintain catalog tables: external tables, partitioned tables and the star schema."""
