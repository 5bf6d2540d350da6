"""Table storage: Parquet directories on any Hadoop file system, and their registration in the Spark catalog."""
