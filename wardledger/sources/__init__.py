"""Readers and writers for hospital databases, Parquet extracts, CSV files and warehouse tables."""
