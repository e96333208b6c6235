"""Readers for typed tables, staged feeds and CSV drop folders. All use explicit schemas."""
