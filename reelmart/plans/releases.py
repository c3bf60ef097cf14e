"""Change detection between published releases of the star schema."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.schemas import FACT_KEY, Star


def get_published_keys(star: Star) -> DataFrame:
    """Return ``table_name`` and key columns for all three tables, with null for absent columns."""
    key_dfs = [
        df.select(
            F.lit(name).alias("table_name"), *[k for k in FACT_KEY if k in df.columns]
        )
        for name, df in star._asdict().items()
    ]
    return union_tables(key_dfs)


def diff_keys(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label keys from two :func:`get_published_keys` results ``added``, ``removed`` or ``kept``."""
    combined = before.selectExpr("*", "false AS is_new").union(
        after.selectExpr("*", "true")
    )
    change_expr = "if(rows_before = 0, 'added', if(rows_after = 0, 'removed', 'kept'))"
    return (
        combined.groupBy(before.columns)
        .agg(
            F.expr("count_if(NOT is_new) rows_before"),
            F.expr("count_if(is_new) rows_after"),
        )
        .withColumn("change", F.expr(change_expr))
    )


def with_fact_changes(
    after: DataFrame, before: DataFrame, movies_before: DataFrame
) -> DataFrame:
    """Add a ``change`` type relative to ``before`` and a ``new_movie`` flag to each fact row.

    A movie is new if it is missing from ``movies_before``, the previous movie dimension.
    """
    counts = "struct(rating_count, tag_count)"
    previous_counts = before.selectExpr(*FACT_KEY, f"{counts} AS earlier")
    existing_movies = movies_before.selectExpr("movie_key", "true AS known").distinct()
    change_expr = f"if(earlier IS NULL, 'inserted', if(earlier = {counts}, 'unchanged', 'updated'))"
    return (
        after.join(previous_counts, FACT_KEY, "left")
        .join(existing_movies, "movie_key", "left")
        .selectExpr(
            *after.columns, f"{change_expr} AS change", "known IS NULL AS new_movie"
        )
    )


def union_tables(tables: list[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)
