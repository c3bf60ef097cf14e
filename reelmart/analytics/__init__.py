"""Analytical queries for movie popularity, engagement and reception."""
