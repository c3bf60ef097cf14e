"""Deterministic means that do not depend on partitioning or row order.

Summing doubles such as 3.7 in a different order can change the result enough to flip a rounding
tie. Values are therefore scaled to whole numbers first, which doubles add exactly.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_SCALE = "1e6"
_MEAN_SCALE = "1e4"


def to_micros(value: str) -> Column:
    """Scale a value to millionths. Values with at most six decimal places become whole numbers."""
    scaled = f"(({value}) * {_MICROS_SCALE})"
    return F.expr(
        f"if(rint({scaled}) / {_MICROS_SCALE} = {value}, rint({scaled}), {scaled})"
    )


def rounded_mean(sum_micros: str, count: str) -> Column:
    """Compute a mean from a sum in millionths, half-even to four decimals; null if count is 0."""
    scaled_mean = (
        f"try_divide({sum_micros}, ({count}) * ({_MICROS_SCALE} / {_MEAN_SCALE}))"
    )
    # Adding zero normalizes -0.0 to 0.0.
    return F.expr(f"rint({scaled_mean}) / {_MEAN_SCALE} + 0d")


def safe_divide(numerator: str, denominator: str) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is zero."""
    return F.expr(f"try_divide({numerator}, {denominator})")


def total(value: str) -> Column:
    """Sum the values, returning 0 instead of null for empty input."""
    return F.expr(f"coalesce(sum({value}), 0)")


def fact_sum_exprs() -> list[Column]:
    """Return additive aggregates over fact rows that can be rolled up to any coarser grain."""
    return [
        F.expr("sum(rating_count) AS ratings"),
        F.expr("sum(tag_count) AS tags"),
        F.sum(weighted_rating_term()).alias("rating_points"),
        F.sum(rating_weight()).alias("rating_weight"),
    ]


def merge_fact_sum_exprs() -> list[Column]:
    """Return aggregates that merge the partial sums from :func:`fact_sum_exprs`."""
    column_names = ("ratings", "tags", "rating_points", "rating_weight")
    return [F.expr(f"sum({name}) AS {name}") for name in column_names]


def weighted_rating_term() -> Column:
    """Return a fact row's weighted-mean term: its mean in ten-thousandths times its rating count."""
    return F.expr(f"rint(avg_rating * {_MEAN_SCALE}) * rating_count")


def rating_weight() -> Column:
    """Return a fact row's weight: its rating count, or 0 if ``avg_rating`` is null."""
    return F.expr("if(avg_rating IS NULL, 0, rating_count)")


def weighted_mean_rating() -> Column:
    """Compute the count-weighted mean of monthly means from :func:`fact_sum_exprs` columns."""
    return F.expr(f"try_divide(rating_points, rating_weight * {_MEAN_SCALE})")
