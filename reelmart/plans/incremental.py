"""Incremental update strategies for the fact table: additive merge and partition overwrite."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.dates import month_key
from reelmart.functions.numeric import isin_integers
from reelmart.operators import activity
from reelmart.operators.events import filter_by_months, get_affected_months
from reelmart.schemas import FACT_KEY, FACT_MOVIE_MONTH
from reelmart.sources.bucketed import BucketedTable
from reelmart.sources.stored import PartitionedTable, StoredTable


class MergedFact:
    """A fact table updated incrementally using only the events in each load.

    It stores sums rather than averages, so late-arriving events never accumulate rounding error.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = BucketedTable(spark, path, "month_key", FACT_KEY)

    def merge(self, load_id: int, events: DataFrame) -> bool:
        """Merge a load idempotently. Return False without writing if it was already applied."""
        label = f"load-{load_id:d}"
        if self.table.holds(label):
            return False
        totals = activity.aggregate_monthly_totals(events).withColumns(
            {"first_load": F.lit(load_id), "last_load": F.lit(load_id)}
        )
        if self.table.exists():
            existing = self.table.read_buckets(get_affected_months(events))
            joined = totals.alias("new").join(existing.alias("old"), FACT_KEY, "left")
            totals = joined.selectExpr(
                *FACT_KEY,
                *[
                    f"nvl(new.{c}, 0) + nvl(old.{c}, 0) AS {c}"
                    for c in activity.ADDITIVE_MEASURES
                ],
                "least(new.first_load, old.first_load) AS first_load",
                "greatest(new.last_load, old.last_load) AS last_load",
            )
        self.table.upsert(totals, label)
        return True

    def read(self) -> DataFrame:
        """Return the fact table with the first and last load that contributed to each row."""
        return activity.build_fact_from_totals(
            self.table.read(), "first_load", "last_load"
        )


class PartitionedFact:
    """A month-partitioned fact table and its month dimension. Partitions are rebuilt in full."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.table = PartitionedTable(
            spark, f"{output_dir}/fact_movie_month", "month_key"
        )
        self.dim_date = StoredTable(spark, f"{output_dir}/dim_date", key=["month_key"])

    def rebuild(self, events: DataFrame, months: list[int] | None = None) -> bool:
        """Rebuild only ``months`` from ``events`` and return whether the rebuild was incremental.

        Falls back to a full rebuild if ``months`` is None or no fact table is stored yet.
        The dimension is written first, so a failure between the writes leaves no orphan fact rows.
        """
        is_incremental = months is not None and bool(self.table.versions.live())
        if is_incremental:
            events = filter_by_months(events, months)
        event_months = events.select(month_key("event_sec").alias("month_key"))
        write_dim_date = (
            self.dim_date.upsert if is_incremental else self.dim_date.replace
        )
        write_dim_date(activity.build_month_dimension(event_months))
        self.table.write(
            activity.build_monthly_fact(events), keep_others=is_incremental
        )
        return is_incremental

    def read(self) -> DataFrame:
        """Return the fact table."""
        return self.table.read().select(*FACT_MOVIE_MONTH)


def summarize_restatements(
    before: DataFrame, after: DataFrame, rebuilt_months: list[int]
) -> DataFrame:
    """Compare monthly row, rating and tag counts between two versions of the fact table."""
    combined = before.selectExpr("*", "'before' AS side").union(
        after.selectExpr("*", "'after'")
    )
    measures = {"rows": "1", "ratings": "rating_count", "tags": "tag_count"}
    sums = [
        F.expr(f"sum(if(side = '{side}', {value}, 0)) AS {name}_{side}")
        for name, value in measures.items()
        for side in ("before", "after")
    ]
    return combined.groupBy("month_key").agg(
        isin_integers("month_key", rebuilt_months).alias("rewritten"), *sums
    )
