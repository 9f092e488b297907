"""Reports on the trip fact table: dashboards, trends, routes and approximate aggregates."""
