"""Output sinks: warehouse tables, file exports and SQL databases."""
