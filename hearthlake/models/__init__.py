"""Statistical models of the current market."""
