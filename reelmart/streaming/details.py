"""Streaming upserts of each film's latest details from detail service responses."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.operators import details
from reelmart.scaling.concurrent import run_concurrently
from reelmart.sources.bucketed import day_bucket_sql, hash_bucket_sql
from reelmart.streaming.job import StreamJob

LIVE_FIELDS = ("title", "popularity", "revenue", "vote_average", "vote_count")


class LatestDetailsJob(StreamJob):
    """Maintain a flattened table of the latest usable response per ID and a table of failed calls."""

    inputs = ("detail_responses",)

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.films = self.state(
            "freshest_details", hash_bucket_sql("tmdb_id"), ["tmdb_id"]
        )
        self.failures = self.state("failed_responses", day_bucket_sql("fetched_sec"))

    def apply(self, batch_df: DataFrame, label: str) -> None:
        latest_df = details.deduplicate_responses(
            details.get_usable_responses(batch_df), latest=True
        )
        failed_df = details.failed_responses(batch_df)
        if self.films.exists(before=label):
            order_key = "struct(fetched_sec, response_id)"
            existing_df = self.films.read_near(batch_df, label).selectExpr(
                "tmdb_id", f"{order_key} AS held"
            )
            latest_df = latest_df.join(existing_df, "tmdb_id", "left").filter(
                f"held IS NULL OR {order_key} > held"
            )
            failed_df = failed_df.join(
                self.failures.read_near(batch_df, label), "response_id", "anti"
            )
        updates_df = latest_df.select(
            "tmdb_id", "response_id", "fetched_sec", "fetch_status", "payload"
        )
        run_concurrently(
            self.spark,
            upsert=lambda: self.films.upsert(
                details.flatten_payload(updates_df, *LIVE_FIELDS), label
            ),
            divert=lambda: self.failures.append(failed_df, label),
        )

    def result(self) -> DataFrame:
        return self.films.read()
