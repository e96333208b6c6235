"""Data mining: market basket analysis, customer similarity and identity resolution."""
