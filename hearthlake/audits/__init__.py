"""Data quality audits of landed files, parsing and cleaning losses, and quarantined rows."""
