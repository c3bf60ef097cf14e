"""DataFrame patterns that keep tasks balanced under key skew."""
