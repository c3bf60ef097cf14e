"""Corpus-wide detection of repeated passages using a partitioned suffix tree."""
