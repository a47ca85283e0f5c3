"""Table storage backends: JDBC databases, Parquet folders on shared storage, and sharding across such nodes."""
