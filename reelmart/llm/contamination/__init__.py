"""Detect benchmark contamination in training text using a per-shard FM-index."""
