"""Persistent cache of detail service documents, used to avoid fetching an ID twice."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.functions.documents import is_json_object
from reelmart.operators import details
from reelmart.scaling.joins import join_lookup
from reelmart.sources.stored import StoredTable


class DetailCache:
    """A cache with one document per ``tmdb_id``.

    Each update is atomic and writes only the incoming documents, so an interrupted run loses no
    data and a retry creates no duplicates.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path, key=["tmdb_id"])

    def read(self) -> DataFrame:
        """Return the cached documents."""
        return self.table.read()

    def fingerprint(self) -> str:
        """Return a fingerprint that changes only on a cache reset, the only way IDs are removed."""
        commits = self.table.versions.finished()
        return commits[0].folder if commits else ""

    def adopt(self, saved_documents: DataFrame) -> None:
        """Import previously saved documents that are readable and whose IDs are not yet cached."""
        self.table.append(details.readable_documents(self._not_held(saved_documents)))

    def merge(self, responses: DataFrame) -> None:
        """Insert the earliest usable response for each uncached ID."""
        earliest = details.deduplicate_responses(
            details.get_usable_responses(self._not_held(responses))
        )
        self.table.append(earliest.select(details.DOCUMENT_COLUMNS))

    def refresh(self, responses: DataFrame) -> None:
        """Upsert the latest usable response for each ID, overwriting any cached document."""
        latest = details.deduplicate_responses(
            details.get_usable_responses(responses), latest=True
        )
        self.table.upsert(latest.select(details.DOCUMENT_COLUMNS))

    def _not_held(self, df: DataFrame) -> DataFrame:
        """Filter to rows with uncached IDs before any payload is parsed."""
        if not self.table.exists():
            return df
        return join_lookup(df, self.read().select("tmdb_id"), "tmdb_id", "anti")


def with_actions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Add an ``action`` to each document in ``after``: ``inserted``, ``replaced`` or ``kept``."""
    previous = before.selectExpr(
        "tmdb_id", "response_id AS earlier_response", "true AS was_held"
    )
    return after.join(previous, "tmdb_id", "left").selectExpr(
        *after.columns,
        """CASE WHEN was_held IS NULL THEN 'inserted'
                WHEN response_id <=> earlier_response THEN 'kept'
                ELSE 'replaced' END AS action""",
    )


def fetch_problems(saved_documents: DataFrame, responses: DataFrame) -> DataFrame:
    """Return IDs with an ``unreadable`` saved file or no usable response (``all_calls_failed``)."""
    unreadable = saved_documents.filter(~is_json_object("payload"))
    successful_ids = (
        details.get_usable_responses(responses).select("tmdb_id").distinct()
    )
    failed_ids = (
        responses.groupBy("tmdb_id").count().join(successful_ids, "tmdb_id", "anti")
    )
    return unreadable.selectExpr(
        "tmdb_id", "'unreadable' AS problem", "0L AS calls"
    ).union(failed_ids.selectExpr("tmdb_id", "'all_calls_failed'", "count"))
