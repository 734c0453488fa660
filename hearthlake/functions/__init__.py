"""Column functions that return null for invalid input, regardless of the session's ANSI mode and time zone."""
