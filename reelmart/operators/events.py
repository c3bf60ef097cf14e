"""Common transformations of the rating and tag event logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.dates import month_key, month_epoch_bounds
from reelmart.functions.text import clean_tag, strip
from reelmart.scaling.spreading import repartition_by_key
from reelmart.settings import MAX_RATING, MIN_RATING

RATING_IN_RANGE_SQL = f"rating BETWEEN {MIN_RATING}d AND {MAX_RATING}d"
EVENT_KIND_SQL = "if(is_rating, 'rating', 'tag') AS kind"


def union_events(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Union batch or streaming ratings and tags, adding an ``is_rating`` flag."""
    return ratings.selectExpr("*", "true AS is_rating").unionByName(
        tags.selectExpr("*", "false AS is_rating"), allowMissingColumns=True
    )


def filter_by_arrival_time(
    df: DataFrame, start: int | None, end: int | None, column: str = "landed_sec"
) -> DataFrame:
    """Keep rows that arrived in ``[start, end)``, in epoch seconds. ``None`` means unbounded."""
    if start is not None:
        df = df.filter(f"{column} >= {start:d}")
    return df if end is None else df.filter(f"{column} < {end:d}")


def get_affected_months(events: DataFrame) -> list[int]:
    """Collect the events' sorted, distinct month keys. The calendar bounds the result size."""
    return sorted(
        row[0] for row in events.select(month_key("event_sec")).distinct().collect()
    )


def filter_by_months(events: DataFrame, months: list[int]) -> DataFrame:
    """Filter events to ``months`` using range predicates that allow Parquet data skipping."""
    intervals: list[list[int]] = []
    for start, end in map(month_epoch_bounds, sorted(months)):
        if intervals and intervals[-1][1] == start:
            intervals[-1][1] = end
        else:
            intervals.append([start, end])
    predicates = [
        f"(event_sec >= {lower} AND event_sec < {upper})" for lower, upper in intervals
    ]
    return events.filter(" OR ".join(predicates) or "false")


def get_distinct_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return in-range ratings with duplicate deliveries removed."""
    return (
        ratings.filter(RATING_IN_RANGE_SQL)
        .select("user_id", "movie_id", "event_sec", "rating")
        .distinct()
    )


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest in-range rating per user and movie, breaking ties by highest rating."""
    # Explicit not-null filters on the keys let all downstream joins reuse a single shuffle.
    valid_ratings = ratings.filter(
        f"{RATING_IN_RANGE_SQL} AND user_id IS NOT NULL AND movie_id IS NOT NULL"
    )
    return (
        repartition_by_key(valid_ratings, "user_id", "movie_id")
        .groupBy("user_id", "movie_id")
        .agg(F.expr("max(struct(event_sec, rating)) AS latest"))
        .select("user_id", "movie_id", "latest.rating", "latest.event_sec")
    )


def clean_tags(tags: DataFrame) -> DataFrame:
    """Normalize tag case, trim whitespace and drop blank tags."""
    return tags.filter(strip("tag") != "").withColumn("tag", clean_tag("tag"))
