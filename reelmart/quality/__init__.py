"""Data quality checks for events, links and the published movie dimension."""
