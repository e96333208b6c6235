"""Multi-step jobs, each with a single entry point."""
