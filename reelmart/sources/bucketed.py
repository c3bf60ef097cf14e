"""Bucketed storage for full-history state, so each batch reads only the buckets it affects."""

from collections.abc import Iterable, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.dates import SECONDS_PER_DAY
from reelmart.functions.numeric import isin_integers
from reelmart.sources.stored import StoredTable

NUM_KEY_BUCKETS = 1 << 16
# Limit on range predicates pushed down to Parquet. Above it, the closest ranges are merged.
MAX_RANGES = 128

_BUCKET_COLUMN = "state_bucket"


def day_bucket_sql(epoch_seconds: str) -> str:
    """Return SQL that buckets an epoch timestamp by UTC day."""
    return f"floor(({epoch_seconds}) / {SECONDS_PER_DAY})"


def hash_bucket_sql(*key: str) -> str:
    """Return SQL that hashes the key columns into one of :data:`NUM_KEY_BUCKETS` buckets."""
    return f"pmod(xxhash64({', '.join(key)}), {NUM_KEY_BUCKETS})"


def explode_days_sql(start: str, end: str) -> str:
    """Return SQL that generates one row per day bucket from ``start`` to ``end``, inclusive."""
    return f"explode(sequence({day_bucket_sql(start)}, {day_bucket_sql(end)}))"


def collect_buckets(rows: DataFrame, bucket: str) -> list[int]:
    """Collect the distinct bucket values. The date range or hash bucket count bounds the result."""
    return [value for (value,) in rows.selectExpr(bucket).distinct().collect()]


class BucketedTable(StoredTable):
    """A stored table whose files are sorted by ``bucket`` to enable Parquet data skipping.

    Rows with the same key must map to the same bucket.
    """

    def __init__(
        self, spark: SparkSession, path: str, bucket: str, key: Sequence[str] = ()
    ):
        super().__init__(spark, path, key)
        self.bucket = bucket

    def read(self, before: str | None = None) -> DataFrame:
        return super().read(before).drop(_BUCKET_COLUMN)

    def written(self, label: str) -> DataFrame:
        return super().written(label).drop(_BUCKET_COLUMN)

    def read_buckets(
        self, buckets: Iterable[int], before: str | None = None
    ) -> DataFrame:
        """Read only the rows in the given buckets."""
        sorted_buckets = sorted(buckets)
        ranges = _buckets_to_ranges(sorted_buckets)
        rows = super().read(before).filter(_bucket_range_condition(ranges))
        if len(ranges) == MAX_RANGES:
            rows = rows.filter(isin_integers(_BUCKET_COLUMN, sorted_buckets))
        return rows.drop(_BUCKET_COLUMN)

    def read_near(self, rows: DataFrame, before: str | None = None) -> DataFrame:
        """Read the stored rows in the buckets that ``rows`` map to."""
        return self.read_buckets(collect_buckets(rows, self.bucket), before)

    def _arranged(self, rows: DataFrame) -> DataFrame:
        bucketed_df = rows.withColumn(_BUCKET_COLUMN, F.expr(self.bucket))
        return bucketed_df.sortWithinPartitions(_BUCKET_COLUMN)

    def _arranged_for_long(self, rows: DataFrame) -> DataFrame:
        return rows.orderBy(_BUCKET_COLUMN, F.xxhash64(*rows.columns))


def _buckets_to_ranges(buckets: list[int]) -> list[tuple[int, int]]:
    gaps = [gap for gap in pairwise(buckets) if gap[1] - gap[0] > 1]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
    )
    starts = [upper for _, upper in widest_gaps]
    ends = [lower for lower, _ in widest_gaps]
    return list(zip(buckets[:1] + starts, ends + buckets[-1:]))


def _bucket_range_condition(ranges: list[tuple[int, int]]) -> str:
    if len(ranges) > 1:
        mid = len(ranges) // 2
        return f"({_bucket_range_condition(ranges[:mid])} OR {_bucket_range_condition(ranges[mid:])})"
    return (
        "({0} >= {1} AND {0} <= {2})".format(_BUCKET_COLUMN, *ranges[0])
        if ranges
        else "false"
    )
