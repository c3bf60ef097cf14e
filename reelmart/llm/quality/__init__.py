"""Document quality filtering with host-level heuristics and a learned rule ensemble."""
