"""Versioned Parquet tables with atomic commits, which stay readable if a write is interrupted.

Spark's overwrite mode deletes the old rows before the new ones exist, and cannot target a table
that the same job reads. Here every write goes to a new numbered directory and is committed by a
marker of the same name in ``_finished``. Nothing is ever deleted; :meth:`VersionLog.superseded`
lists the directories that readers no longer need. A table supports only one writer at a time.
"""

import uuid
from collections.abc import Sequence
from functools import reduce
from itertools import takewhile
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    Observation,
    SparkSession,
    Window,
)
from pyspark.sql import functions as F

from reelmart.scaling.joins import join_lookup
from reelmart.session import temporary_session_defaults
from reelmart.sources.folders import Place

SNAPSHOT = "snapshot"
APPEND = "append"
UPSERT = "upsert"

# Compaction merges this many versions with equal write counts into one, so both read and write
# amplification grow logarithmically with the number of writes.
MERGED_AT_ONCE = 4
# In an upsert, a row with this column set to true deletes its key.
TOMBSTONE_COLUMN = "is_removed"

LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class Version(NamedTuple):
    """A committed write: its operation type, caller-supplied label and data directory.

    A compacted version supersedes the versions it merges, and its ``writes`` is the sum of theirs.
    """

    kind: str
    label: str
    folder: str
    writes: int


class VersionLog:
    """The commit log of a table directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.place = Place(spark, path)
        self._markers = self.place / "_finished"
        self._known: list[Version] = []

    def finished(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        if self._markers.entry_count() != len(self._known):
            self._known = [self._version(marker) for marker in self._markers.names()]
        return self._known

    def live(self, before: str | None = None) -> list[Version]:
        """Return the active versions from the last snapshot up to, but excluding, label ``before``."""
        live_versions: list[Version] = []
        for version in self.finished():
            if version.label == before:
                break
            if version.kind == SNAPSHOT:
                live_versions.clear()
            compacted_writes = version.writes if version.writes > 1 else 0
            while live_versions and compacted_writes:
                compacted_writes -= live_versions.pop().writes
            live_versions.append(version)
        return live_versions

    def superseded(self) -> list[str]:
        """List the directories that no new reader needs: superseded versions and aborted writes.

        Excludes any write that may still be in progress, and anything that a retry of the last
        labelled write would read.
        """
        committed = self.finished()
        last_label = next(
            (version.label for version in reversed(committed) if version.label), None
        )
        retained_paths = {
            version.folder for version in self.live() + self.live(before=last_label)
        }
        retained_paths |= {
            version.folder for version in committed if version.label == last_label
        }
        dir_names = [name for name in self.place.names() if name[:8].isdigit()]
        paths = [
            (self.place / name).path
            for name in dir_names
            if int(name[:8]) <= len(committed)
        ]
        return [path for path in paths if path not in retained_paths]

    def add(
        self,
        kind: str,
        rows: DataFrame,
        label: str = "",
        writes: int = 1,
        **options: object,
    ) -> str:
        """Write ``rows`` to a new directory (Parquet by default), commit it and return its path."""
        committed = self.finished()
        name = f"{len(committed) + 1:08d}-{kind}-{uuid.uuid4().hex[:8]}-{writes}"
        version_dir = self.place / name
        marker = f"{name}@{quote(label, safe='')}"
        rows.write.format("parquet").save(version_dir.path, **options)
        (version_dir / "_schema").create(rows.schema.toNullable().toDDL())
        (self._markers / marker).create()
        self._known = [*committed, self._version(marker)]
        return version_dir.path

    def reader(self) -> DataFrameReader:
        """Return a reader with the table's current schema, avoiding schema inference."""
        live_versions = self.live()
        if not live_versions:
            raise FileNotFoundError(f"no finished table in {self.place.path}")
        spark = self.place.spark
        return spark.read.schema(
            Place(spark, f"{live_versions[0].folder}/_schema").read_text()
        )

    def _version(self, marker: str) -> Version:
        name, _, label = marker.partition("@")
        _, kind, _, writes, *_ = *name.split("-"), 1
        return Version(kind, unquote(label), (self.place / name).path, int(writes))


class StoredTable:
    """A table with atomic overwrite, append and upsert operations.

    An upsert replaces all existing rows that match an incoming row on ``key``. Upserts are
    merge-on-read: only the incoming rows are written, and readers merge them until compaction.

    A write with a ``label`` is applied at most once, so retried loads and batches are idempotent.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str] = ()):
        self.key = list(key)
        self.versions = VersionLog(spark, path)

    def exists(self, before: str | None = None) -> bool:
        """Return whether any write is committed, ignoring ``before`` and later writes."""
        return bool(self.versions.live(before))

    def holds(self, label: str) -> bool:
        """Return whether the write with this label is committed."""
        return bool(label) and any(
            version.label == label for version in self.versions.finished()
        )

    def fingerprint(self) -> str:
        """Return a string that changes with every commit."""
        return ", ".join(version.folder for version in self.versions.live())

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current table, or its state before the write labelled ``before``."""
        return _drop_tombstones(self._combined(self.versions.live(before))).drop(
            TOMBSTONE_COLUMN
        )

    def written(self, label: str) -> DataFrame:
        """Read only the rows written under this label."""
        (version,) = [
            version for version in self.versions.finished() if version.label == label
        ]
        return self.versions.reader().parquet(version.folder)

    def replace(
        self, rows: DataFrame, *figures: Column, partition_by: Sequence[str] = ()
    ) -> dict:
        """Overwrite the table. Return the row count as ``rows``, plus the metrics in ``figures``."""
        observation = Observation()
        observed_df = self._arranged(rows).observe(
            observation, F.expr("count(*) AS rows"), *figures
        )
        self.versions.add(SNAPSHOT, observed_df, partitionBy=list(partition_by) or None)
        return observation.get

    def append(self, rows: DataFrame, label: str = "") -> None:
        """Append rows. If the table has a key, the incoming keys must not already exist."""
        self._change(APPEND, rows, label)

    def upsert(self, rows: DataFrame, label: str = "") -> None:
        """Insert rows, replacing any existing rows with the same keys."""
        if not self.key:
            raise ValueError("only a table with a key can take an upsert")
        self._change(UPSERT if self.exists() else SNAPSHOT, rows, label)

    def _change(self, kind: str, rows: DataFrame, label: str) -> None:
        if not self.holds(label):
            self.versions.add(kind, self._arranged(rows), label)
        while True:
            live_versions = self.versions.live()
            candidates = live_versions[-MERGED_AT_ONCE:]
            if (
                len(candidates) < MERGED_AT_ONCE
                or candidates[0].writes > candidates[-1].writes
            ):
                return
            rows = self._combined(candidates)
            kind = (
                UPSERT
                if any(version.kind == UPSERT for version in candidates)
                else APPEND
            )
            if candidates == live_versions:
                kind, rows = SNAPSHOT, _drop_tombstones(rows)
            writes = sum(version.writes for version in candidates)
            self.versions.add(kind, self._arranged_for_long(rows), writes=writes)

    def _arranged(self, rows: DataFrame) -> DataFrame:
        """Prepare incoming rows for writing. Returns them unchanged by default."""
        return rows

    def _arranged_for_long(self, rows: DataFrame) -> DataFrame:
        """Rebalance compacted rows to produce well-sized output files."""
        return rows.hint("rebalance")

    def _combined(self, versions: list[Version]) -> DataFrame:
        reader = self.versions.reader()
        base_versions = versions[:1] + list(
            takewhile(lambda v: v.kind != UPSERT, versions[1:])
        )
        base_df = reader.parquet(*[version.folder for version in base_versions])
        changes = [
            reader.parquet(version.folder) for version in versions[len(base_versions) :]
        ]
        if not changes:
            return base_df
        latest_df = self._newest(changes)
        unchanged_df = join_lookup(
            base_df, latest_df.select(self.key), self.key, "anti", null_safe=True
        )
        return unchanged_df.unionByName(latest_df)

    def _newest(self, changes: list[DataFrame]) -> DataFrame:
        """Return each key's rows from the latest change set that contains the key."""
        if len(changes) == 1:
            return changes[0]
        indexed_dfs = [
            df.withColumn("_change", F.lit(i)) for i, df in enumerate(changes)
        ]
        union_df = reduce(DataFrame.unionByName, indexed_dfs)
        last_change = F.max("_change").over(Window.partitionBy(self.key))
        return (
            union_df.withColumn("_last", last_change)
            .filter("_change = _last")
            .drop("_change", "_last")
        )


class PartitionedTable:
    """A table partitioned by one column, with support for dynamic partition overwrite.

    Each partition is read from the latest version containing it, so the others are never rewritten.
    """

    def __init__(self, spark: SparkSession, path: str, column: str):
        self.spark = spark
        self.column = column
        self.versions = VersionLog(spark, path)

    def write(self, rows: DataFrame, keep_others: bool) -> None:
        """Overwrite the partitions present in ``rows``, dropping the rest unless ``keep_others``."""
        # Rebalancing writes a small partition as one file and splits a large one across tasks.
        rebalanced_df = rows.hint("rebalance", self.column)
        self.versions.add(
            UPSERT if keep_others else SNAPSHOT, rebalanced_df, partitionBy=self.column
        )

    def read(self) -> DataFrame:
        """Read the latest version of each partition."""
        reader = self.versions.reader()
        dfs = []
        seen_partitions = set()
        # By default Spark launches one task per directory when listing files.
        listing_tasks = str(self.spark.sparkContext.defaultParallelism)
        with temporary_session_defaults(
            self.spark, {LISTING_TASKS_SETTING: listing_tasks}
        ):
            for base_path in (
                version.folder for version in reversed(self.versions.live())
            ):
                partitions = {
                    name for name in Place(self.spark, base_path).names() if "=" in name
                } - seen_partitions
                if partitions or not dfs:
                    paths = [f"{base_path}/{name}" for name in sorted(partitions)]
                    dfs.append(reader.option("basePath", base_path).parquet(*paths))
                seen_partitions |= partitions
        return reduce(DataFrame.unionByName, dfs)


def with_tombstones(rows: DataFrame, deleted_keys_df: DataFrame) -> DataFrame:
    """Add tombstones for deleted keys to an upsert. All writes to the table must use this schema."""
    tombstones_df = deleted_keys_df.withColumn(TOMBSTONE_COLUMN, F.lit(True))
    return rows.unionByName(tombstones_df, allowMissingColumns=True)


def overwrite_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    table = StoredTable(rows.sparkSession, path)
    table.replace(rows)
    return table.read()


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return (
        rows.filter(f"{TOMBSTONE_COLUMN} IS NOT TRUE")
        if TOMBSTONE_COLUMN in rows.columns
        else rows
    )
