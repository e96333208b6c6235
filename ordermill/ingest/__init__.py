"""Parse, validate and load daily CSV records into the base tables."""
