"""Table sinks for Parquet folders, the Spark catalog and SQL warehouses."""
