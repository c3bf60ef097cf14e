"""Top-N rows per group.

Spark applies a limit on ``row_number`` both before and after the shuffle, so each task shuffles
only its local top N and a skewed group never ends up in a single partition in full.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based rank in ``place``."""
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {n:d}")


def first_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first row of each group, with all its columns."""
    return top_per_group(df, group_by, order_by, 1).drop("place")
