"""Relational database tables, read and written through Spark's JDBC data source with one connection per task."""
