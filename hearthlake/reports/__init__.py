"""Dashboard reports on the current market, built from the output of `plans.current.market_listings`."""
