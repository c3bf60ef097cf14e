"""DataFrame transformations used to build the warehouse."""
