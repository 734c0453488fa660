"""Data sources: Parquet tables, the source registry, landing folders, and tables replayed as streams."""
