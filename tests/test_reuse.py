"""Step reuse is opt-in and requires unchanged sources. All test data is synthetic."""

from unittest.mock import Mock, patch

import pytest

from reelmart.operators import details, pruning
from reelmart.plans import queries
from reelmart.plans.build import Build
from reelmart.plans.reuse import StepRunner
from reelmart.plans.warehouse import CsvWarehouse, Warehouse
from reelmart.settings import PruneRules
from reelmart.sources.raw import RawInputs
from tests.support import to_epoch, make_df, collect_rows, write_inputs

LATER = to_epoch("2023-06-01")
TABLES = {
    "movies": [(1, "Alpha", "Drama"), (1, "Alpha", "Drama"), (2, None, None)],
    "movie_links": [(1, "1", 10), (1, None, None), (2, "2", 20)],
    "movie_ratings": [
        *[(1, 1, 4.0, 0, 0)] * 20,
        (1, 1, None, LATER, LATER),
        (1, 2, None, 0, 0),
    ],
    "detail_documents": [(10, "not json"), (20, '{"original_language": "fr"}')],
}


def spy_on(module, name):
    return patch.object(module, name, wraps=getattr(module, name))


def test_republish_reuses_activity_stats_and_documents(spark, tmp_path):
    inputs = write_inputs(tmp_path, **TABLES)
    warehouse = Warehouse(spark, f"{tmp_path}/out")
    with spy_on(pruning, "activity_stats") as stats_spy:
        with spy_on(details, "readable_documents") as documents_spy:
            queries.republish_star(spark, inputs, warehouse.root, PruneRules(1, 1))
    assert (stats_spy.call_count, documents_spy.call_count) == (1, 1)
    changes = warehouse.reports.latest("prune_star")["report"]["changes"]
    assert list(changes.values()) == [3, 3, 0, 3, 3, 0, 2, 2, 0]
    movies = warehouse.export("dim_movie").read()
    assert collect_rows(movies, "title", "tmdb_original_language") == [
        ("Alpha", None),
        (None, "fr"),
    ]


def test_refresh_reuses_movie_dimension_when_catalog_is_unchanged(spark, tmp_path):
    inputs = write_inputs(tmp_path, **TABLES)
    warehouse = Warehouse(spark, f"{tmp_path}/out")
    refreshed_df = queries.refresh_warehouse(spark, inputs, warehouse.root)
    assert collect_rows(
        refreshed_df, "month_key", "rating_count", "title", "new_movie"
    ) == [
        (197001, 20, "Alpha", True),
        (202306, 1, "Alpha", True),
    ]
    for state, stage in (("base", "build_star"), ("titled", "enrich_with_imdb")):
        assert len(warehouse.working(state, "dim_movie").versions.finished()) == 1
        assert warehouse.reports.latest(stage)["report"]["rows"]["dim_movie"] == 3


def test_catalog_and_dump_changes_propagate_to_movie_dimension(spark, tmp_path):
    inputs = write_inputs(tmp_path, **TABLES)
    warehouse = Warehouse(spark, f"{tmp_path}/out")
    updated_tables = {
        "movies": [(2, "Beta", None)],
        "title_ratings": [("tt0000002", "7.5", "9")],
    }
    updated_dir = write_inputs(tmp_path / "newer", **updated_tables)

    def build_enriched_movies(*changed_tables):
        path_overrides = {
            name: f"{updated_dir}/{name}.parquet" for name in changed_tables
        }
        build = Build(RawInputs(spark, inputs, path_overrides), warehouse)
        for stage in ("build_star", "enrich_with_imdb"):
            build.run_stage(stage, reuse=True)
        movies = warehouse.working("titled", "dim_movie").read()
        return collect_rows(movies.filter("movie_key = 2"), "title", "imdb_avg_rating")

    assert build_enriched_movies() == [(None, None)]
    assert build_enriched_movies("movies") == [("Beta", None)]
    assert build_enriched_movies("movies", "title_ratings") == [("Beta", 7.5)]


@pytest.mark.parametrize("kind", [Warehouse, CsvWarehouse])
def test_step_reruns_when_inputs_or_outputs_change(spark, tmp_path, kind):
    inputs = write_inputs(tmp_path)
    warehouse = kind(spark, f"{tmp_path}/out")
    table, cache = warehouse.working("base", "dim_movie"), warehouse.cache

    def step_executes(reuse=True, **conditions):
        runner = StepRunner(
            RawInputs(spark, inputs, conditions=conditions), warehouse.reports, reuse
        )
        step_fn = Mock(return_value={"rows": 7})
        assert runner.run("step", step_fn, [table, cache], ["movies"]) == {"rows": 7}
        return step_fn.called

    assert step_executes() and not step_executes()
    assert step_executes(reuse=False)
    for key in (1, 2):
        table.replace(make_df(spark, "movie_key bigint", [(key,)]))
        assert step_executes() and not step_executes()
    write_inputs(tmp_path, **TABLES)
    assert step_executes() and not step_executes()
    for folder in ("first", "afresh"):
        cache = Warehouse(spark, f"{tmp_path}/{folder}").cache
        cache.adopt(make_df(spark, "detail_documents", [(1, "{}")]))
        assert step_executes() and not step_executes()
    assert step_executes(movies="movie_id = 1")
