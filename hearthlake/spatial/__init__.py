"""Geospatial reports based on coordinates rather than place names."""
