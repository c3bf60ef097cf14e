"""Raw input readers, stored tables, scratch storage and CSV exports."""
