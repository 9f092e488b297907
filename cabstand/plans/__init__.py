"""Lazy query plans for the dimensional model: staging, trip fact table, dimensions and marts."""
