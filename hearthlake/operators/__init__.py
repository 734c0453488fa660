"""Domain-agnostic DataFrame operators that handle skew by never sending a whole large group to a single task."""
