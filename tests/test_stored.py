"""Tests for stored tables, reports and scratch storage, with a focus on interrupted writes."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from reelmart.sources import bucketed, scratch, stored
from reelmart.sources.reports import ReportLog
from reelmart.sources.stored import StoredTable
from tests.stops import Stopped, inject_write_failure
from tests.support import make_df, get_physical_plan, collect_rows


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, "key bigint, value string", rows).coalesce(1)


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "table"), key=["key"])


def test_read_before_first_write_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_table_can_be_replaced_from_itself(table, pairs):
    table.replace(pairs((1, "a"), (2, "b")))
    assert table.replace(table.read().filter("key = 2")) == {"rows": 1}
    assert collect_rows(table.read()) == [(2, "b")]
    assert len(table.versions.superseded()) == 1


def test_latest_upsert_wins_including_null_keys(table, pairs):
    table.upsert(pairs((1, "a"), (2, "a"), (None, "a")))
    table.upsert(pairs((2, "b"), (3, "b"), (None, "b")), "second")
    table.upsert(pairs((3, "c"), (None, "c")))
    table.append(pairs((4, "d")))
    assert collect_rows(table.read()) == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
        (4, "d"),
        (None, "c"),
    ]
    assert collect_rows(table.read(before="second")) == [
        (1, "a"),
        (2, "a"),
        (None, "a"),
    ]
    assert collect_rows(table.written("second")) == [(2, "b"), (3, "b"), (None, "b")]


def test_labelled_write_is_idempotent(table, pairs):
    for _ in range(2):
        table.append(pairs((1, "a")), "load 2024/01@noon")
    assert collect_rows(table.read()) == [(1, "a")]


def test_upserts_are_compacted_into_snapshot(table, pairs, monkeypatch):
    monkeypatch.setattr(stored, "MERGED_AT_ONCE", 3)
    for batch_id in range(3):
        table.upsert(
            pairs((0, str(batch_id)), (batch_id + 1, "new")), f"load-{batch_id}"
        )
    assert [version.kind for version in table.versions.live()] == [stored.SNAPSHOT]
    retry_folders = {version.folder for version in table.versions.live(before="load-2")}
    assert len(retry_folders) == 2 and table.versions.superseded() == []
    table.upsert(pairs((0, "offered again")), "load-1")
    assert collect_rows(table.read()) == [(0, "2"), (1, "new"), (2, "new"), (3, "new")]


def test_compaction_drops_tombstones_without_restoring_deleted_keys(
    table, pairs, monkeypatch
):
    monkeypatch.setattr(stored, "MERGED_AT_ONCE", 2)
    for batch_id in range(8):
        deleted_keys_df = pairs((batch_id - 3, None)).select("key")
        table.upsert(stored.with_tombstones(pairs((batch_id, "new")), deleted_keys_df))
        assert (
            collect_rows(table.read())
            == [(key, "new") for key in range(batch_id + 1)][-3:]
        )
    (snapshot,) = table.versions.live()
    assert table.versions.reader().parquet(snapshot.folder).count() == 3


def test_bucketed_table_compacts_appends_and_filters_by_day(
    spark, tmp_path, monkeypatch
):
    bucketed_table = bucketed.BucketedTable(
        spark, str(tmp_path), bucketed.day_bucket_sql("id")
    )
    for day in range(50):
        bucketed_table.append(
            spark.range(day * 86_400, (day + 1) * 86_400, 8_640, 1), f"batch-{day}"
        )
        assert len(bucketed_table.versions.live()) <= 9
    assert bucketed_table.read().count() == 500
    two_days_df = bucketed_table.read_buckets([7, 30])
    assert len(two_days_df.collect()) == 20
    assert "GreaterThanOrEqual(state_bucket,7)" in get_physical_plan(two_days_df)
    monkeypatch.setattr(bucketed, "MAX_RANGES", 2)
    assert (
        bucketed_table.read_buckets([7, 9, 30]).count() == 30
        and bucketed_table.read_buckets([]).isEmpty()
    )


def test_interrupted_write_is_not_visible(table, pairs):
    table.replace(pairs((1, "a")))
    with inject_write_failure(), pytest.raises(Stopped):
        table.replace(pairs((1, "half")))
    assert collect_rows(table.read()) == [(1, "a")]
    assert table.versions.superseded() == []
    table.append(pairs((2, "b")))
    assert len(table.versions.superseded()) == 1


def test_truncated_report_is_treated_as_missing(spark, tmp_path):
    reports = ReportLog(spark, str(tmp_path))
    reports.add("load", {"rows": 1})
    reports.add("other_load", {"rows": 2})
    assert reports.latest("load") == {"rows": 1}
    # The JSON is deliberately truncated to simulate an interrupted write.
    (tmp_path / "reports" / "00000003-load.json").write_text('{"rows"')
    assert reports.latest("load") is None


def test_scratch_tables_are_written_to_shared_folder(spark, pairs):
    table = scratch.ScratchTable(pairs((1, "a"), (5, "b")), top="max(key)")
    assert (table.size, table.figures["top"]) == (2, 5)
    assert Path(table.path).parent == Path(scratch.get_shared_folder(spark))
    table.discard()
    assert not table.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
