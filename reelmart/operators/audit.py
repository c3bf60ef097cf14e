"""Coverage and data quality metrics. Violations are reported and never fail a job.

Single-table metrics are lists of aggregate expressions, so a job can collect them while writing
the table instead of scanning it again.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.measures import total
from reelmart.operators.titles import FILM_TYPE
from reelmart.scaling.joins import join_lookup
from reelmart.schemas import FACT_KEY, Star
from reelmart.settings import MAX_RATING, MIN_RATING

# Report label for each star table's row count.
ROW_COUNT_NAMES = {
    "dim_movie": "movies",
    "fact_movie_month": "fact_rows",
    "dim_date": "months",
}

# SQL for the number of violating rows per fact key, where ``copies`` is the key's row count.
_GRAIN_CHECKS = {
    "duplicate_fact_rows": "copies - 1",
    "null_movie_keys": "if(movie_key IS NULL, copies, 0)",
    "null_month_keys": "if(month_key IS NULL, copies, 0)",
}

# Maps each metric to the column it checks and its violation condition.
_RANGE_CHECKS = {
    "negative_rating_counts": ("rating_count", "{} < 0"),
    "negative_tag_counts": ("tag_count", "{} < 0"),
    "means_below_min": ("avg_rating", f"{{}} < {MIN_RATING}"),
    "means_above_max": ("avg_rating", f"{{}} > {MAX_RATING}"),
}


def title_coverage_metrics(dim_movie: DataFrame) -> list[Column]:
    """Return metrics for how much of the dimension matched the title dumps."""
    metrics = [F.expr("count(*) AS total_rows")]
    match_columns = {
        "basics": "title_type",
        "ratings": "imdb_avg_rating",
        "directors": "director_name",
    }
    for name, column in match_columns.items():
        matched_sql = _count_if_sql(dim_movie, column, "{} IS NOT NULL")
        metrics += _count_and_share(matched_sql, f"matched_{name}", f"{name}_share")
    non_film_sql = _count_if_sql(dim_movie, "title_type", f"{{}} != '{FILM_TYPE}'")
    return [*metrics, F.expr(f"{non_film_sql} AS non_movie_matches")]


def document_coverage_metrics(dim_movie: DataFrame) -> list[Column]:
    """Return metrics for how much of the dimension has details, a language and a company."""
    count_exprs = {
        "ok": _count_if_sql(dim_movie, "tmdb_fetch_status", "{} = 'ok'"),
        "language": _count_if_sql(
            dim_movie, "tmdb_original_language", "{} IS NOT NULL"
        ),
        "company": _count_if_sql(dim_movie, "tmdb_primary_company", "{} IS NOT NULL"),
        "not_found": _count_if_sql(dim_movie, "tmdb_fetch_status", "{} = 'not_found'"),
    }
    metrics = [F.expr("count(*) AS total_rows")]
    for name, count_sql in count_exprs.items():
        metrics += _count_and_share(count_sql, f"{name}_rows", f"{name}_share")
    return metrics


def count_grain_violations(fact: DataFrame) -> DataFrame:
    """Return one row counting fact rows beyond the first per key and rows with null keys."""
    return (
        fact.groupBy(FACT_KEY)
        .agg(F.expr("count(*) AS copies"))
        .agg(*_sum_columns(_GRAIN_CHECKS))
    )


def count_range_violations(fact: DataFrame) -> list[Column]:
    """Count fact rows with a negative count or an out-of-range mean. Nulls are ignored."""
    return [
        F.expr(f"{_count_if_sql(fact, *check)} AS {name}")
        for name, check in _RANGE_CHECKS.items()
    ]


def count_missing_attributes(dim_movie: DataFrame) -> list[Column]:
    """Count movies without a title and movies without a primary genre."""
    is_blank = "coalesce({}, '') = ''"
    return [
        F.expr(f"{_count_if_sql(dim_movie, column, is_blank)} AS missing_{column}s")
        for column in ("title", "primary_genre")
    ]


def count_star_rows(star: Star) -> DataFrame:
    """Return one row with the row count of each star table."""
    names = ("movie_rows", "month_rows", "fact_rows")
    return combine_metrics(
        *[df.selectExpr(f"count(*) AS {n}") for n, df in zip(names, star)]
    )


def audit_star(star: Star) -> DataFrame:
    """Return one row of grain, key, range and attribute violation counts, plus table row counts."""
    return audit_aggregated_star(
        star._replace(fact_movie_month=aggregate_by_fact_key(star.fact_movie_month))
    )


def aggregate_by_fact_key(fact: DataFrame, *flags: str) -> DataFrame:
    """Count rows (``copies``) and range violations, grouped by fact key and ``flags``."""
    return fact.groupBy(*FACT_KEY, *flags).agg(
        F.expr("count(*) AS copies"), *count_range_violations(fact)
    )


def audit_aggregated_star(star: Star) -> DataFrame:
    """Like :func:`audit_star`, for a fact table pre-aggregated by :func:`aggregate_by_fact_key`."""
    dim_movie, dim_date, key_counts = star
    fact_metrics = {
        **_GRAIN_CHECKS,
        "orphan_movie_rows": "if(missing_movie, copies, 0)",
        "orphan_month_rows": "if(missing_month, copies, 0)",
        **{name: name for name in _RANGE_CHECKS},
        "fact_rows": "copies",
    }
    metrics = combine_metrics(
        _with_missing_flags(key_counts, star).agg(*_sum_columns(fact_metrics)),
        dim_movie.agg(
            *count_missing_attributes(dim_movie), F.expr("count(*) AS movie_rows")
        ),
        dim_date.selectExpr("count(*) AS month_rows"),
    )
    size_columns = ["movie_rows", "month_rows", "fact_rows"]
    return metrics.select(
        *[name for name in metrics.columns if name not in size_columns], *size_columns
    )


def compare_row_counts(
    before: Mapping[str, int], after: Mapping[str, int]
) -> dict[str, int]:
    """Return before, after and removed row counts for each star table."""
    changes = {}
    for table, name in ROW_COUNT_NAMES.items():
        changes[f"{name}_before"] = before[table]
        changes[f"{name}_after"] = after[table]
        changes[f"{name}_removed"] = before[table] - after[table]
    return changes


def compute_pruning_impact(flagged_fact: DataFrame, dim_movie: DataFrame) -> DataFrame:
    """Predict the :func:`compare_row_counts` metrics, as one row, from the fact's pruning flags."""
    monthly_counts = flagged_fact.groupBy("month_key").agg(
        F.expr("count(*) AS all_rows"), F.expr("count_if(kept) AS kept_rows")
    )
    retained_movies = flagged_fact.filter("kept").select("movie_key", "kept").distinct()
    counts = combine_metrics(
        join_lookup(dim_movie, retained_movies, "movie_key", "left").selectExpr(
            "count(*) AS movies_before", "count(kept) AS movies_after"
        ),
        monthly_counts.selectExpr(
            "sum(all_rows) AS fact_rows_before",
            "sum(kept_rows) AS fact_rows_after",
            "count(*) AS months_before",
            "count_if(kept_rows > 0) AS months_after",
        ),
    )
    templates = ("{0}_before", "{0}_after", "{0}_before - {0}_after AS {0}_removed")
    return counts.selectExpr(
        *[t.format(name) for name in ROW_COUNT_NAMES.values() for t in templates]
    )


def find_orphan_rows(star: Star) -> DataFrame:
    """Return fact rows with no matching movie or month, flagging which is missing."""
    return _with_missing_flags(star.fact_movie_month, star).filter(
        "missing_movie OR missing_month"
    )


def combine_metrics(*reports: DataFrame) -> DataFrame:
    """Combine single-row DataFrames of counts into one row."""
    unioned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), reports)
    return unioned.selectExpr(
        *[f"coalesce(max({n}), 0) AS {n}" for n in unioned.columns]
    )


def _with_missing_flags(df: DataFrame, star: Star) -> DataFrame:
    for name, dimension in (("movie", star.dim_movie), ("month", star.dim_date)):
        dim_keys = dimension.selectExpr(
            f"{name}_key", f"false AS missing_{name}"
        ).distinct()
        df = join_lookup(df, dim_keys, f"{name}_key", "left").fillna(
            True, [f"missing_{name}"]
        )
    return df


def _sum_columns(exprs: Mapping[str, str]) -> list[Column]:
    return [total(expr).alias(name) for name, expr in exprs.items()]


def _count_if_sql(df: DataFrame, column: str, condition: str) -> str:
    """Build SQL counting rows where ``column`` meets the condition, or 0 if the column is absent."""
    return f"count(if({condition.format(column) if column in df.columns else 'false'}, 1, NULL))"


def _count_and_share(count_sql: str, count_name: str, share_name: str) -> list[Column]:
    return [
        F.expr(f"{count_sql} AS {count_name}"),
        F.expr(f"try_divide({count_sql}, count(*)) AS {share_name}"),
    ]
