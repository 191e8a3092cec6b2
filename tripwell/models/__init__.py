"""Models trained in Spark on the full dataset, whose size is independent of the row count."""
