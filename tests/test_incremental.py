"""Incremental updates never lose or duplicate rows, wherever they are interrupted."""

import json
from pathlib import Path

import pytest

from reelmart import cli
from reelmart.operators.activity import build_month_dimension, build_monthly_fact
from reelmart.plans import queries
from reelmart.plans.detail_cache import DetailCache
from reelmart.plans.incremental import MergedFact, PartitionedFact
from reelmart.plans.views import Views
from reelmart.plans.warehouse import Warehouse
from tests.stops import Stopped, inject_write_failure
from tests.support import (
    assert_same_table,
    to_epoch,
    make_df,
    collect_rows,
    write_inputs,
)


@pytest.fixture(scope="module")
def events(spark, awkward_inputs):
    return Views(spark, awkward_inputs).events


def test_interrupted_merge_preserves_previous_fact(spark, events, tmp_path):
    first_batch = events.filter("user_id < 50")
    second_batch = events.filter("user_id >= 50")
    fact = MergedFact(spark, str(tmp_path))
    assert fact.merge(1, first_batch)
    with inject_write_failure(), pytest.raises(Stopped):
        fact.merge(2, second_batch)
    assert_same_table(
        fact.read().drop("first_load", "last_load"), build_monthly_fact(first_batch)
    )

    assert fact.merge(2, second_batch)
    assert not fact.merge(1, first_batch)
    assert_same_table(
        fact.read().drop("first_load", "last_load"), build_monthly_fact(events)
    )


def test_rebuild_rewrites_only_affected_partitions(spark, events, tmp_path):
    def snapshot_files():
        paths = Path(fact.table.versions.place.path).rglob("*.parquet")
        return {(file, file.stat().st_mtime_ns) for file in paths}

    fact = PartitionedFact(spark, str(tmp_path))
    fact.rebuild(events.filter("event_sec BETWEEN 1000000 AND 4000000000"))
    before = snapshot_files()
    affected_months = [197001, 210011, 210012]
    with inject_write_failure(
        lambda table: table.endswith("fact_movie_month")
    ), pytest.raises(Stopped):
        fact.rebuild(events, affected_months)
    fact.rebuild(events, affected_months)

    assert before < snapshot_files()
    assert {file.parent.name for file, _ in snapshot_files() - before} == {
        f"month_key={m}" for m in affected_months
    }
    assert_same_table(fact.read(), build_monthly_fact(events))
    assert_same_table(
        fact.dim_date.read(), build_month_dimension(build_monthly_fact(events))
    )


def test_cli_applies_incremental_loads(spark, tmp_path, capsys):
    def run_cli(command, *options):
        cli.main(
            [command, *options, "--input", inputs, "--output", f"{inputs}/{command}"]
        )
        return json.loads(capsys.readouterr().out)

    ratings = [
        (1, 7, 4.0, 0, 0),
        (1, 7, 3.0, to_epoch("2000-02-01"), to_epoch("2024-03-01")),
    ]
    inputs = write_inputs(tmp_path, movie_ratings=ratings)
    assert [run_cli("merge", "1")["merged"] for _ in range(2)] == [True, False]
    expected = [(7, 197001, 1, 4.0, 0), (7, 200002, 1, 3.0, 0)]
    for rebuilt_months in ("all", [200002]):
        assert run_cli("restate", "--landed-since", "2024-03-01") == {
            "rebuilt_months": rebuilt_months
        }
        assert (
            collect_rows(PartitionedFact(spark, f"{inputs}/restate").read()) == expected
        )


@pytest.mark.parametrize(
    ("change", "expected"),
    [
        (DetailCache.merge, [(1, "ok", None), (2, "ok", 11)]),
        (DetailCache.refresh, [(1, "not_found", 10), (2, "ok", 12)]),
    ],
)
def test_cache_updates_are_atomic_and_idempotent(spark, tmp_path, change, expected):
    calls = [(10, 1, 5, 404, None), (11, 2, 5, 200, "{}"), (12, 2, 5, 200, "{}")]
    responses = make_df(
        spark, "detail_responses", [*calls, *calls, (13, 2, 6, 500, "")]
    )
    cache = DetailCache(spark, str(tmp_path))
    cache.adopt(make_df(spark, "detail_documents", [(1, "{}"), (2, "{")]))
    with inject_write_failure(), pytest.raises(Stopped):
        change(cache, responses)
    assert collect_rows(cache.read()) == [(1, "ok", None, "{}")]
    for _ in range(2):
        change(cache, responses)
        assert collect_rows(cache.read().drop("payload")) == expected


def test_reports_unreadable_files_and_failed_fetches(spark, tmp_path):
    calls = [
        (1, 5, 1, 500, None),
        (2, 5, 2, None, None),
        (3, 6, 1, 429, ""),
        (4, 6, 2, 404, ""),
    ]
    inputs = write_inputs(
        tmp_path, detail_documents=[(1, "[]"), (2, "{}")], detail_responses=calls
    )
    queries.upsert_detail_documents(spark, inputs, inputs)
    failures = Warehouse(spark, inputs).staging("fetch_problems").read()
    assert collect_rows(failures) == [(1, "unreadable", 0), (5, "all_calls_failed", 2)]


def test_cached_ids_are_no_longer_pending(spark, awkward_inputs, tmp_path):
    def collect_pending_ids():
        return set(
            collect_rows(
                queries.pending_detail_ids(spark, awkward_inputs, root), "tmdb_id"
            )
        )

    root = str(tmp_path)
    pending_before = collect_pending_ids()
    cached_ids = set(
        collect_rows(
            queries.upsert_detail_documents(spark, awkward_inputs, root), "tmdb_id"
        )
    )
    assert pending_before & cached_ids
    assert collect_pending_ids() == pending_before - cached_ids
