"""Data sources and sinks: CSV and JSON files, partitioned and filtered table reads, exports and extracts."""
