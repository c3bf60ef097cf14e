"""Shared utilities for corpus operators: tokenization, array helpers and Spark task execution."""
