"""Synthetic and sampled shop datasets for demos, load tests and development."""
