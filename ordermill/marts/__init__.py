"""Definitions, storage and refresh logic for the six data marts."""
