"""Streaming event deduplication and the interval join between tags and ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.dates import month_key
from reelmart.scaling.joins import join_lookup
from reelmart.sources.bucketed import (
    BucketedTable,
    collect_buckets,
    day_bucket_sql,
    explode_days_sql,
)
from reelmart.streaming.job import RATING_INPUTS, StreamJob


def append_new_events(
    event_log: BucketedTable, batch_df: DataFrame, label: str
) -> None:
    """Deduplicate a batch and append the events that are not already in the log.

    Duplicates are removed map-side before the shuffle, which streaming ``dropDuplicates`` does
    not do. Duplicates share an ``event_sec``, so only the batch's days are read from the log, and
    only rows matching the batch's timestamps are shuffled.
    """
    events_df = batch_df.drop("landed_sec").distinct()
    if event_log.exists(before=label):
        existing_df = event_log.read_near(batch_df, before=label)
        candidates_df = join_lookup(
            existing_df, batch_df.select("event_sec").distinct(), "event_sec", "semi"
        )
        events_df = join_lookup(
            events_df, candidates_df, events_df.columns, "anti", null_safe=True
        )
    event_log.append(events_df, label)


class DeduplicateRatingsJob(StreamJob):
    """Maintain a table of distinct rating events, regardless of how late duplicates arrive."""

    inputs = RATING_INPUTS

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.ratings = self.state("distinct_ratings", day_bucket_sql("event_sec"))

    def apply(self, batch_df: DataFrame, label: str) -> None:
        append_new_events(self.ratings, batch_df, label)

    def result(self) -> DataFrame:
        return self.ratings.read().select(
            "user_id",
            "movie_id",
            "event_sec",
            "rating",
            month_key("event_sec").alias("month_key"),
        )


class TaggedRatingsJob(StreamJob):
    """Join each tag to ratings for the same user and movie within ``max_lag_seconds``.

    Each pair is appended exactly once, by the batch in which its second event arrives.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, max_lag_seconds: int = 3_600
    ):
        super().__init__(spark, output_dir)
        self.reach = max_lag_seconds
        self.events = self.state("distinct_events", day_bucket_sql("event_sec"))
        self.pairs = self.table("tagged_ratings")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter("rating IS NOT NULL OR tag IS NOT NULL")

    def apply(self, batch_df: DataFrame, label: str) -> None:
        append_new_events(self.events, batch_df, label)
        new_df = self.events.written(label)
        if self.events.exists(before=label):
            lookup_days_expr = explode_days_sql(
                f"event_sec - {self.reach}", f"event_sec + {self.reach}"
            )
            existing_df = self.events.read_buckets(
                collect_buckets(new_df, lookup_days_expr), before=label
            )
            pairs_df = self._pair(new_df, new_df.unionByName(existing_df)).union(
                self._pair(existing_df, new_df)
            )
        else:
            pairs_df = self._pair(new_df, new_df)
        self.pairs.append(pairs_df, label)

    def result(self) -> DataFrame:
        return self.pairs.read()

    def _pair(self, tag_source_df: DataFrame, rating_source_df: DataFrame) -> DataFrame:
        """Join tags to ratings. A time bucket in the join key limits each tag to three buckets."""
        join_keys = ["user_id", "movie_id"]
        period_expr = f"floor(event_sec / {self.reach})"
        ratings_df = rating_source_df.filter("is_rating").selectExpr(
            *join_keys, "rating", "event_sec AS rating_sec", f"{period_expr} AS period"
        )
        tags_df = tag_source_df.filter("NOT is_rating").selectExpr(
            *join_keys,
            "tag",
            "event_sec AS tag_sec",
            f"explode(sequence({period_expr} - 1, {period_expr} + 1)) AS period",
        )
        return (
            tags_df.join(ratings_df, [*join_keys, "period"])
            .drop("period")
            .withColumn("lag_sec", F.expr("tag_sec - rating_sec"))
            .filter(f"abs(lag_sec) <= {self.reach}")
        )
