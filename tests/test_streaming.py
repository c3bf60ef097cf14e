"""Test that streaming results match batch results despite out-of-order data and restarts."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reelmart import cli
from reelmart.plain_sql import build_standalone_sql
from reelmart.settings import PruneRules
from reelmart.sources import stored
from reelmart.sources.bucketed import BucketedTable
from reelmart.sources.raw import RawInputs
from reelmart.streaming.landing import DeduplicateRatingsJob
from reelmart.streaming.qualification import MovieQualificationJob
from reelmart.streaming.replay import replay
from reelmart.streaming.rollups import MonthlyFactJob
from reelmart.streaming.sessions import UserSessionsJob
from tests.stops import Stopped, inject_write_failure
from tests.support import (
    assert_same_table,
    collect_rows,
    run_sql,
    settings,
    write_inputs,
)

# Jobs with a side output: the table's attribute name and the SQL for its expected row count.
SIDE_TABLES = {
    "month_close": (
        "late_feed",
        f"SELECT sum(late_rows)::BIGINT FROM ({build_standalone_sql('stream_month_close')})",
    ),
    "detail_upsert": (
        "failures",
        f"SELECT count(*) FROM ({build_standalone_sql('classify_responses')}) WHERE fetch_status = 'failed'",
    ),
}


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def deliver_batch(
    input_dir: str,
    inbox: Path,
    table_names: tuple[str, ...],
    batch_id: int,
    in_order: bool,
) -> None:
    """Write one of three batches of each table to the inbox, split by landing time or at random."""
    for name in table_names:
        table = pq.read_table(f"{input_dir}/{name}.parquet")
        rng = random.Random(name)
        if in_order:
            batch_ids = [
                (landed_sec > 1e9) + (landed_sec > 1.69e9)
                for landed_sec in table["landed_sec"].to_pylist()
            ]
        else:
            batch_ids = [rng.randrange(3) for _ in range(table.num_rows)]
        (inbox / name).mkdir(parents=True, exist_ok=True)
        mask = pa.array([row_batch_id == batch_id for row_batch_id in batch_ids])
        pq.write_table(table.filter(mask), inbox / name / f"load-{batch_id}.parquet")


@pytest.mark.parametrize("name", cli.STREAMS)
def test_stream_handles_out_of_order_data_and_restarts(
    spark, awkward_inputs, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(stored, "MERGED_AT_ONCE", 2)
    inbox = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    needs_catalog = name in ("genre_activity", "movie_qualification")
    catalog_args = [RawInputs(spark, awkward_inputs)["movies"]] if needs_catalog else []
    job = cli.STREAMS[name](spark, output_dir, *catalog_args)
    in_order = name == "movie_qualification"

    deliver_batch(awkward_inputs, inbox, job.inputs, 0, in_order)
    written_tables = []
    with inject_write_failure(written_tables.append):
        job.catch_up(str(inbox))

    # Fail the second batch during its last write, then again after all its writes complete.
    deliver_batch(awkward_inputs, inbox, job.inputs, 1, in_order)
    with inject_write_failure(written_tables[-1].__eq__), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        job.catch_up(str(inbox))

    def apply_then_fail(batch, label):
        type(job).apply(job, batch, label)
        raise Stopped(label)

    monkeypatch.setattr(job, "apply", apply_then_fail)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        job.catch_up(str(inbox))

    deliver_batch(awkward_inputs, inbox, job.inputs, 2, in_order)
    path_args = [
        "--inbox",
        str(inbox),
        "--output",
        output_dir,
        "--catalog",
        awkward_inputs,
    ]
    assert cli.main(["stream", name, *path_args]) == 0
    assert_same_table(
        job.result(), run_sql(build_standalone_sql(f"stream_{name}"), awkward_inputs)
    )
    if name in SIDE_TABLES:
        attribute, sql = SIDE_TABLES[name]
        assert [(getattr(job, attribute).read().count(),)] == collect_rows(
            run_sql(sql, awkward_inputs)
        )


def test_late_event_merges_two_sessions(spark, tmp_path):
    ratings = [(1, 7, 4.0, 10_000, 1), (1, 7, 3.0, 13_600, 1), (1, 8, 2.0, 15_401, 2)]
    late_ratings = [(1, 8, None, 11_800, 3), (1, 7, 1.0, 8_200, 3)]
    raw = RawInputs(spark, write_inputs(tmp_path, movie_ratings=ratings + late_ratings))
    sessions_df = replay(UserSessionsJob(spark, str(tmp_path / "output")), raw)
    assert collect_rows(sessions_df) == [
        (1, 8_200, 13_600, 4, 0, 2),
        (1, 15_401, 15_401, 1, 0, 1),
    ]


def test_multi_day_session_can_be_extended_at_either_end(spark, tmp_path):
    session_ratings = [
        (1, 7, 4.0, event_sec, 1) for event_sec in range(100_000, 400_001, 1_500)
    ]
    boundary_ratings = [(1, 8, 4.0, 401_000, 2)] * 200 + [(1, 9, 4.0, 99_000, 3)] * 200
    raw = RawInputs(
        spark, write_inputs(tmp_path, movie_ratings=session_ratings + boundary_ratings)
    )
    sessions_df = replay(UserSessionsJob(spark, str(tmp_path / "output")), raw, loads=5)
    assert collect_rows(sessions_df) == [(1, 99_000, 401_000, 601, 0, 3)]


def test_interrupted_backfill_resumes_and_reads_only_affected_days(
    spark, tmp_path, monkeypatch
):
    ratings = [
        (user_id, 7, 4.0, day * 86_400, day)
        for day in range(30)
        for user_id in range(5)
    ]
    raw = RawInputs(
        spark, write_inputs(tmp_path, movie_ratings=[*ratings, (0, 7, 4.0, 0, 29)])
    )
    job = DeduplicateRatingsJob(spark, str(tmp_path / "output"))
    write_counter = iter(range(9))
    read_counts = []
    with inject_write_failure(lambda _: next(write_counter) == 1), pytest.raises(
        StreamingQueryException
    ):
        replay(job, raw)

    def read_buckets_spy(*args):
        df = BucketedTable.read_buckets(job.ratings, *args)
        read_counts.append(df.count())
        return df

    monkeypatch.setattr(job.ratings, "read_buckets", read_buckets_spy)
    assert replay(job, raw).count() == len(ratings)
    assert read_counts == [0, 5]


def test_qualified_movie_is_evicted_from_state(spark, tmp_path):
    ratings = [(user_id, 1, 4.0, 0, user_id) for user_id in range(6)] + [
        (0, 2, 4.0, 0, 0)
    ]
    movies = [(1, "One", None), (2, "Two", None)]
    raw = RawInputs(spark, write_inputs(tmp_path, movie_ratings=ratings, movies=movies))
    job = MovieQualificationJob(
        spark, str(tmp_path / "output"), raw["movies"], PruneRules(3, 1)
    )
    assert collect_rows(replay(job, raw)) == [(1, 2, 3, 1)]
    assert collect_rows(job.waiting.read(), "movie_key") == [(2,)]


def test_replay_rejects_existing_inbox(spark, empty_inputs, tmp_path):
    (tmp_path / "inbox").mkdir()
    with pytest.raises(FileExistsError):
        replay(MonthlyFactJob(spark, str(tmp_path)), RawInputs(spark, empty_inputs))


def test_start_rejects_existing_tables_without_checkpoint(spark, tmp_path):
    job = MonthlyFactJob(spark, str(tmp_path))
    job.fact.upsert(spark.range(1), "batch-0")
    with pytest.raises(FileNotFoundError, match="progress"):
        job.start(str(tmp_path))
