"""Column expressions. The ``*_sql`` helpers return SQL strings so they can be reused in views."""
