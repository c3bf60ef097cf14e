"""Sessionizing a batch of events requires only a few shuffles."""

from reelmart.streaming.sessions import UserSessionsJob
from tests.shuffles import capture_shuffled_rows
from tests.support import collect_rows, settings


def test_first_batch_is_shuffled_three_times(spark, tmp_path):
    events = spark.range(2_000).selectExpr(
        "id % 500 AS user_id",
        "id AS movie_id",
        "id * 10 AS event_sec",
        "true AS is_rating",
    )
    job = UserSessionsJob(spark, str(tmp_path))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with capture_shuffled_rows(spark) as shuffle_row_counts:
            job.apply(events, "batch-0")
    assert (
        collect_rows(job.result(), "ratings", "tags", "movies") == [(1, 0, 1)] * 2_000
    )
    assert sum(shuffle_row_counts) < 4 * 2_000
