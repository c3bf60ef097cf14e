"""Change history (SCD Type 2) of the movie details that a cache refresh would overwrite."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators import details
from reelmart.scaling.running import split_skewed_groups, with_running_columns

TRACKED_COLUMNS = ("fetch_status", "release_status", "budget", "revenue")


def build_change_history(responses: DataFrame) -> DataFrame:
    """Collapse an ID's consecutive usable responses with equal :data:`TRACKED_COLUMNS` into versions.

    A version is valid from its first response until the next version's first. An ID may have been
    polled any number of times, so its responses are sorted in blocks instead of in a single task.
    """
    states = (
        details.flatten_payload(
            details.get_usable_responses(responses), "status", "budget", "revenue"
        )
        .withColumnRenamed("status", "release_status")
        .distinct()
    )
    keys = ["tmdb_id"]
    order_by = ["fetched_sec", "response_id"]
    state = F.struct(*TRACKED_COLUMNS)
    blocks = split_skewed_groups(states, keys, order_by)
    with_previous = with_running_columns(
        blocks, keys, order_by, previous={"previous_state": state}
    )
    change_flag = (~state.eqNullSafe(F.col("previous_state"))).cast("long")
    versions = (
        with_running_columns(
            with_previous, keys, order_by, totals={"version_no": change_flag}
        )
        .groupBy("tmdb_id", "version_no", *TRACKED_COLUMNS)
        .agg(
            F.expr("count(*) AS responses"),
            F.expr("min(fetched_sec) AS valid_from_sec"),
        )
    )
    end_times = versions.selectExpr(
        "tmdb_id", "version_no - 1 AS version_no", "valid_from_sec AS valid_to_sec"
    )
    return versions.join(end_times, ["tmdb_id", "version_no"], "left")
