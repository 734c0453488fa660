"""Entity resolution for listings, name variants and ids."""
