"""WARC archives and the two-level index used to look up their records."""
