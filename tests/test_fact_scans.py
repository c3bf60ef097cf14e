"""The fact table is never scanned just for row counts, months or movies. All data is synthetic."""

import pytest

from reelmart.plans import queries, releases
from reelmart.plans.build import Build
from reelmart.plans.warehouse import CsvWarehouse, Warehouse
from reelmart.schemas import FACT_MOVIE_MONTH
from reelmart.settings import BuildSettings, PruneRules
from reelmart.sources.raw import RawInputs
from tests.shuffles import capture_scanned_rows
from tests.support import (
    make_arrow_table,
    to_epoch,
    make_df,
    get_physical_plan,
    collect_rows,
    write_inputs,
)

MOVIES = [(movie_id, f"Film {movie_id}", "Drama") for movie_id in range(10)]
RATINGS = [
    (1, m, 4.0, to_epoch(f"{year}-01-01"), 0)
    for m in range(10)
    for year in range(2000, 2020)
]


def make_fact_df(spark, rows):
    return spark.createDataFrame(make_arrow_table(FACT_MOVIE_MONTH, rows))


def test_build_and_prune_stages_avoid_redundant_scans(spark, tmp_path):
    raw_inputs = RawInputs(
        spark, write_inputs(tmp_path, movies=MOVIES, movie_ratings=RATINGS)
    )
    build = Build(raw_inputs, Warehouse(spark, f"{tmp_path}/out"))
    full_scans = []
    for stage in ("build_star", "enrich_with_imdb", "prune_star"):
        with capture_scanned_rows(spark) as counts:
            build.run_stage(stage)
        full_scans.append(sum(count >= len(RATINGS) for count in counts))
    # Build: events and the wide table. Enrich: none. Prune: stats, retained rows and grain check.
    assert full_scans == [2, 0, 3]


def test_refresh_diff_scans_previous_fact_once(spark, tmp_path):
    inputs = write_inputs(tmp_path, movies=MOVIES, movie_ratings=RATINGS)
    plan = get_physical_plan(
        queries.refresh_warehouse(spark, inputs, f"{tmp_path}/out")
    )
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert sum("/reelmart-" in line for line in scans) == 1


def test_null_event_timestamp_produces_null_month_row(spark, tmp_path):
    ratings = [(1, 1, 4.0, None, 0), (1, 1, 4.0, 0, 0)]
    queries.build_star(
        spark, write_inputs(tmp_path, movie_ratings=ratings), f"{tmp_path}/out"
    )
    dim_date_df = Warehouse(spark, f"{tmp_path}/out").working("base", "dim_date").read()
    assert collect_rows(dim_date_df, "month_key") == [(197001,), (None,)]


@pytest.mark.parametrize("kind", [Warehouse, CsvWarehouse])
def test_pruning_counts_duplicate_rows_and_null_keys(
    spark, empty_inputs, tmp_path, kind
):
    warehouse = kind(spark, str(tmp_path))
    movie_table, date_table, fact_table = warehouse.working_tables("titled")
    titles = [(1, "A"), (1, "A"), (None, "B")]
    movie_table.replace(make_df(spark, "movie_key bigint, title string", titles))
    dates = [(200001, 2000), (200001, 2000), (200002, 2000), (None, 2000)]
    date_table.replace(make_df(spark, "month_key bigint, year bigint", dates))
    keys = [
        (1, 200001),
        (1, 200001),
        (1, None),
        (1, 200003),
        (None, 200002),
        (2, 200002),
    ]
    fact_table.replace(make_fact_df(spark, [(*key, 1, None, 0) for key in keys]))

    build = Build(
        RawInputs(spark, empty_inputs), warehouse, BuildSettings(PruneRules(0, 0))
    )
    report = build.run_stage("prune_star")
    assert list(report["changes"].values()) == [3, 3, 0, 6, 4, 2, 4, 2, 2]
    assert list(report["grain"].values()) == [1, 0, 1]
    assert collect_rows(warehouse.working("pruned", "dim_date").read()) == dates[:2]


def test_fact_changes_do_not_fan_out_on_duplicate_keys_or_match_null_keys(spark):
    before_df = make_fact_df(spark, [(1, 200001, 1, 4.0, 0), (None, 200001, 1, 4.0, 0)])
    after_df = before_df.union(
        make_fact_df(spark, [(1, 200002, 1, 4.0, 0), (2, 200001, 1, 4.0, 0)])
    )
    movies_df = make_df(spark, "movie_key bigint", [(1,), (1,), (None,)])
    changes_df = releases.with_fact_changes(after_df, before_df, movies_df)
    assert collect_rows(changes_df, "movie_key", "change", "new_movie") == [
        (1, "inserted", False),
        (1, "unchanged", False),
        (2, "inserted", True),
        (None, "inserted", True),
    ]
