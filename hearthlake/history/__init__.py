"""Listing history: incrementally updated tables, point-in-time snapshots, and price trends."""
