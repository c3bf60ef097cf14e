"""A movie analytics warehouse on Spark: monthly popularity, engagement and reception."""

__version__ = "0.1.0"
