"""Tokenization: training sequence packing and incrementally updated token counts."""
