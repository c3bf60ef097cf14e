"""Shared source, checkpoint and sink handling for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelmart.operators.events import union_events
from reelmart.scaling.joins import join_lookup
from reelmart.schemas import RAW_SCHEMAS, to_ddl
from reelmart.session import temporary_session_defaults
from reelmart.sources.bucketed import BucketedTable
from reelmart.sources.folders import Place
from reelmart.sources.scratch import ScratchTable
from reelmart.sources.stored import StoredTable

RATING_INPUTS = ("movie_ratings",)
EVENT_INPUTS = ("movie_ratings", "movie_tags")

# State outgrows the heap, so keep it on disk in RocksDB and checkpoint only each batch's changes.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Base class for jobs that stream Parquet files from ``<input_dir>/<input>`` into tables.

    On restart, Spark replays the uncommitted batch. Each batch reads tables in their pre-batch
    state and labels its writes, so a retry neither loses nor duplicates data.
    """

    inputs: tuple[str, ...] = EVENT_INPUTS
    output_mode = "append"
    # Approximate byte limit per input per batch. None processes the whole backlog in one batch.
    batch_bytes: int | None = 64 << 30

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = output_dir
        self._tables: list[StoredTable] = []

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Update the stored tables with one micro-batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    def start(
        self, input_dir: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``1 hour``, or else ``availableNow``."""
        checkpoint_dir = Place(self.spark, self.output_dir) / "progress"
        if not checkpoint_dir.exists() and any(
            table.exists() for table in self._tables
        ):
            # Batch IDs would restart from zero, and batches would be skipped as already applied.
            raise FileNotFoundError(
                f"the tables have outlived their progress in {checkpoint_dir.path}"
            )
        rate_limit = (
            {"maxBytesPerTrigger": self.batch_bytes} if self.batch_bytes else {}
        )
        reader = self.spark.readStream.options(recursiveFileLookup=True, **rate_limit)
        streams = [
            reader.schema(to_ddl(RAW_SCHEMAS[name])).parquet(f"{input_dir}/{name}")
            for name in self.inputs
        ]
        stream_df = (
            union_events(*streams) if self.inputs == EVENT_INPUTS else streams[0]
        )
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(
                lambda batch_df, batch_id: self.apply(batch_df, f"batch-{batch_id}")
            )
            .option("checkpointLocation", checkpoint_dir.path)
            .trigger(**trigger)
        )
        # The number of state store partitions is fixed on the first run, so size it to the cluster.
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(
                self.spark.sparkContext.defaultParallelism
            )
        }
        with temporary_session_defaults(
            self.spark, STATE_STORE_DEFAULTS | shuffle_conf
        ):
            return writer.start()

    def catch_up(self, input_dir: str) -> None:
        """Resume from the checkpoint, process all available files, and stop."""
        self.start(input_dir).awaitTermination()

    def table(self, name: str, key: Sequence[str] = ()) -> StoredTable:
        """Register and return a table in this job's output directory."""
        self._tables.append(StoredTable(self.spark, f"{self.output_dir}/{name}", key))
        return self._tables[-1]

    def state(
        self, name: str, bucket_expr: str, key: Sequence[str] = ()
    ) -> BucketedTable:
        """Register and return a bucketed table, so batches can read only the buckets they need."""
        self._tables.append(
            BucketedTable(self.spark, f"{self.output_dir}/{name}", bucket_expr, key)
        )
        return self._tables[-1]


def upsert_totals(table: BucketedTable, sums_df: DataFrame, label: str) -> None:
    """Add a batch's sums (one row per key) to the running totals, writing only those keys."""
    if not table.exists(before=label):
        table.upsert(sums_df, label)
        return
    staged_sums = ScratchTable(sums_df)
    measures = [name for name in sums_df.columns if name not in table.key]
    existing_df = table.read_near(staged_sums.rows, label).selectExpr(
        *table.key, "struct(*) AS stored"
    )
    totals_df = join_lookup(
        staged_sums.rows, existing_df, table.key, "left", null_safe=True
    ).selectExpr(
        *table.key,
        *[f"nvl({name}, 0) + nvl(stored.{name}, 0) AS {name}" for name in measures],
    )
    table.upsert(totals_df, label)
    staged_sums.discard()
