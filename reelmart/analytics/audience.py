"""User activity, retention and profile analytics.

Events are aggregated to one row per user and month before any window function runs, so even the
most active user contributes at most one row per month.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.dates import month_index, month_key
from reelmart.operators.events import EVENT_KIND_SQL
from reelmart.scaling.joins import join_lookup
from reelmart.scaling.spreading import repartition_by_key
from reelmart.sources.scratch import materialize


def get_active_user_months(events: DataFrame) -> DataFrame:
    """Aggregate events to one row per user and active month."""
    return events.groupBy("user_id", month_key("event_sec").alias("month_key")).agg(
        F.expr("count_if(is_rating) AS ratings"),
        F.expr("count_if(NOT is_rating) AS tags"),
        F.expr("min(event_sec) AS first_sec"),
        F.expr("max(event_sec) AS last_sec"),
    )


def count_monthly_active_users(events: DataFrame) -> DataFrame:
    """Count monthly active users, split into new, retained from the prior month, and returning."""
    return (
        get_active_user_months(events)
        .withColumn("month", month_index("month_key"))
        .selectExpr(
            "*", "month - lag(month) OVER (PARTITION BY user_id ORDER BY month) AS gap"
        )
        .groupBy("month_key")
        .agg(
            F.expr("count(*) AS active_users"),
            F.expr("count_if(ratings > 0) AS raters"),
            F.expr("count_if(tags > 0) AS taggers"),
            F.expr("count_if(gap IS NULL) AS new_users"),
            F.expr("count_if(gap = 1) AS retained_users"),
            F.expr("count_if(gap > 1) AS returning_users"),
        )
    )


def compute_cohort_retention(events: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts defined by each user's first active month."""
    months_since = month_index("month_key") - month_index("cohort_month")
    return (
        get_active_user_months(events)
        .withColumn(
            "cohort_month", F.min("month_key").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_month", months_since.cast("int").alias("months_since"))
        .agg(F.expr("count(*) AS active_users"))
        .selectExpr(
            "*", "max(active_users) OVER (PARTITION BY cohort_month) AS cohort_users"
        )
        .selectExpr("*", "active_users / cohort_users AS retention")
    )


def build_user_dimension(
    events: DataFrame, latest_ratings: DataFrame, genres: DataFrame
) -> DataFrame:
    """Build one row per user with activity, favourite genre, and user vs. audience mean rating."""
    activity = (
        get_active_user_months(repartition_by_key(events, "user_id"))
        .groupBy("user_id")
        .agg(
            F.expr("sum(ratings) AS rating_rows"),
            F.expr("sum(tags) AS tag_rows"),
            F.expr("count(*) AS active_months"),
            F.expr("min(first_sec) AS first_sec"),
            F.expr("max(last_sec) AS last_sec"),
        )
    )
    latest_ratings = materialize(latest_ratings.select("user_id", "movie_id", "rating"))
    movies = materialize(
        latest_ratings.groupBy("movie_id")
        .agg(F.expr("avg(rating) AS crowd"))
        .join(genres, "movie_id", "left")
    )
    genre_order_sql = "if(primary_genre IS NULL, NULL, struct(-movies, primary_genre))"
    preferences = (
        repartition_by_key(join_lookup(latest_ratings, movies, "movie_id"), "user_id")
        .groupBy("user_id", "primary_genre")
        .agg(
            F.expr("count(*) AS movies"),
            F.expr("sum(rating) AS own_stars"),
            F.expr("sum(crowd) AS crowd_stars"),
        )
        .groupBy("user_id")
        .agg(
            F.expr("sum(movies) AS movies_rated"),
            F.expr("sum(own_stars) / sum(movies) AS mean_rating"),
            F.expr("sum(crowd_stars) / sum(movies) AS crowd_rating"),
            F.expr(f"min({genre_order_sql}).primary_genre AS favourite_genre"),
        )
    )
    return activity.join(preferences, "user_id", "left").fillna(0, ["movies_rated"])


def sample_users(
    events: DataFrame, downsample_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Return all events for about 1 in ``downsample_factor`` users, with a sampling weight.

    Sampling depends only on a seeded hash of the user ID, so it needs no shuffle, is
    deterministic, and stays stable as events are added.
    """
    uniform_hash_sql = f"xxhash64({seed:d}L, user_id) / pow(2, 64) + 0.5d"
    return events.filter(f"{uniform_hash_sql} <= 1 / {downsample_factor:d}").selectExpr(
        EVENT_KIND_SQL,
        "user_id",
        "movie_id",
        "event_sec",
        "rating",
        "tag",
        f"{downsample_factor} AS weight",
    )
