"""Streaming detection of movies that meet the activity thresholds for entering the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.dates import month_key
from reelmart.scaling.joins import join_lookup
from reelmart.scaling.ranking import top_per_group
from reelmart.schemas import FACT_KEY
from reelmart.settings import PruneRules
from reelmart.sources.bucketed import collect_buckets, hash_bucket_sql
from reelmart.sources.scratch import ScratchTable
from reelmart.sources.stored import with_tombstones
from reelmart.streaming.job import StreamJob


class MovieQualificationJob(StreamJob):
    """Emit one row per catalog movie when it meets the activity thresholds.

    Loads must arrive complete and in ``landed_sec`` order. A pending movie keeps one state row per
    active month between batches; its state is deleted once the movie has been emitted.
    """

    batch_bytes = None

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        movies: DataFrame,
        rules: PruneRules = PruneRules(),
    ):
        super().__init__(spark, output_dir)
        self.catalog = movies.selectExpr("movie_id AS movie_key").distinct()
        self.rules = rules
        self.waiting = self.state(
            "waiting_movies", hash_bucket_sql("movie_key"), ["movie_key"]
        )
        self.feed = self.state("qualified_movies", hash_bucket_sql("movie_key"))

    def apply(self, batch_df: DataFrame, label: str) -> None:
        candidates_df = self.catalog
        activity_df = batch_df.groupBy(
            F.expr("movie_id AS movie_key"),
            month_key("event_sec").alias("month_key"),
            "landed_sec",
        ).agg(F.expr("count_if(is_rating) AS ratings"))
        if self.waiting.exists(before=label):
            batch_keys_df = activity_df.select("movie_key").distinct()
            buckets = collect_buckets(batch_df, hash_bucket_sql("movie_id"))
            state_df = self.waiting.read_buckets(buckets, label).join(
                batch_keys_df, "movie_key", "semi"
            )
            activity_df = activity_df.unionByName(state_df)
            catalog_keys_df = self.catalog.join(batch_keys_df, "movie_key", "semi")
            candidates_df = catalog_keys_df.join(
                self.feed.read_buckets(buckets, label), "movie_key", "anti"
            )

        staged_activity = ScratchTable(
            join_lookup(activity_df, candidates_df, "movie_key", "semi")
        )
        monthly_df = staged_activity.rows.groupBy(FACT_KEY).agg(
            F.expr("min(landed_sec) AS landed_sec"), F.expr("sum(ratings) AS ratings")
        )
        self.feed.append(self._qualified(staged_activity.rows, monthly_df), label)
        qualified_keys_df = self.feed.written(label).select("movie_key")
        pending_df = monthly_df.join(qualified_keys_df, "movie_key", "anti")
        self.waiting.upsert(with_tombstones(pending_df, qualified_keys_df), label)
        staged_activity.discard()

    def result(self) -> DataFrame:
        return self.feed.read()

    def _qualified(self, activity_df: DataFrame, monthly_df: DataFrame) -> DataFrame:
        """Return qualifying movies with their qualification time and their metrics as of that time.

        The qualification time is the later of the arrival of the last required rating and the
        first arrival for the last required month. Both are among a movie's first few rows, so a
        top-N selection avoids a full sort of its activity.
        """
        key_cols = ["movie_key"]
        order_cols = ["landed_sec"]
        min_months = max(self.rules.min_active_months, 1)
        qualified_df = top_per_group(monthly_df, key_cols, order_cols, min_months)
        qualified_df = qualified_df.filter(f"place = {min_months}").selectExpr(
            "movie_key", "landed_sec AS qualified_sec"
        )
        if min_ratings := self.rules.min_total_ratings:
            running_total_expr = (
                "sum(ratings) OVER (PARTITION BY movie_key ORDER BY landed_sec)"
            )
            rating_threshold_df = (
                top_per_group(
                    activity_df.filter("ratings > 0"), key_cols, order_cols, min_ratings
                )
                .withColumn("so_far", F.expr(running_total_expr))
                .filter(f"so_far >= {min_ratings}")
                .groupBy(key_cols)
                .agg(F.expr("min(landed_sec) AS rated_sec"))
            )
            qualified_df = qualified_df.join(rating_threshold_df, key_cols).selectExpr(
                "movie_key", "greatest(qualified_sec, rated_sec) AS qualified_sec"
            )
        return (
            join_lookup(activity_df, qualified_df, key_cols)
            .filter("landed_sec <= qualified_sec")
            .groupBy("movie_key", "qualified_sec")
            .agg(
                F.expr("sum(ratings) AS total_ratings"),
                F.expr("count(DISTINCT month_key) AS active_months"),
            )
        )
