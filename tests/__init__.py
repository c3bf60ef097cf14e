"""Test suite for reelmart."""
