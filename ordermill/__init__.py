"""A PySpark data warehouse for an online shop, from daily CSV ingestion to dashboards."""
