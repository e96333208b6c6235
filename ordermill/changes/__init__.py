"""Change tracking for the feeds, preserving the history that a plain upsert overwrites."""
