"""Readers and writers for CSV deliveries, Parquet directories, the warehouse and scratch storage."""
