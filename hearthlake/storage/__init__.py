"""Storage layer: catalog tables, write-once batch folders and the shared scratch folder."""
