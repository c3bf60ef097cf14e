"""Size-balanced sharding that co-locates linked documents."""
