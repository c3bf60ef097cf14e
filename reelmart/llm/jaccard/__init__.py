"""Exact Jaccard similarity join on word shingles, and near-duplicate grouping."""
