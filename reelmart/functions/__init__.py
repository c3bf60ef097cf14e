"""Column expressions shared by all jobs.

Each function takes column names or Spark SQL expression strings and returns a ``Column`` composed
of built-in expressions. Invalid values become null instead of raising, with ANSI mode on or off.
"""
