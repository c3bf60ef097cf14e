"""Map-side aggregation applies only to popular movies (hot keys), to limit scan task memory."""

import re

import pytest

from reelmart.directory import QUERIES
from reelmart.operators import activity, pruning
from reelmart.plain_sql import build_standalone_sql
from reelmart.scaling import spreading
from tests.shuffles import capture_shuffled_rows
from tests.support import (
    assert_same_table,
    make_df,
    get_physical_plan,
    collect_rows,
    run_sql,
    settings,
    write_inputs,
    capture_write_plans,
)

PER_MOVIE_QUERIES = [
    "movie_activity_stats",
    "filter_by_activity",
    "join_activity_stats",
    "export_final_csv",
    "movie_momentum",
]
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize("name", PER_MOVIE_QUERIES)
def test_non_hot_keys_skip_map_side_aggregation(spark, awkward_inputs, name):
    with capture_write_plans() as plans:
        plans.append(get_physical_plan(QUERIES[name](spark, awkward_inputs)))
    assert not re.search(
        r"hashpartitioning\(movie_id#\w+, _groupingexpression", "".join(plans)
    )


@pytest.mark.parametrize("name", PER_MOVIE_QUERIES)
def test_results_match_reference_with_hot_keys(
    spark, awkward_inputs, monkeypatch, name
):
    monkeypatch.setattr(spreading, "POPULAR_FROM_ROWS", 22)
    expected = run_sql(build_standalone_sql(name), awkward_inputs)
    assert_same_table(QUERIES[name](spark, awkward_inputs), expected)


def test_hot_key_is_aggregated_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(spreading, "POPULAR_FROM_ROWS", 1_000)
    events_df = spark.range(0, 50_000, 1, 4).selectExpr(
        "if(id % 100 = 0, id, nullif(id % 2, 0)) AS movie_id",
        "id * 100 AS event_sec",
        "id % 7 > 0 AS is_rating",
        "if(id % 7 > 1, id % 9 / 2, NULL) AS rating",
    )
    with capture_shuffled_rows(spark) as counts:
        monthly_totals = activity.aggregate_monthly_totals_by_movie(events_df).toArrow()
    assert sum(counts) < 1_000
    assert_same_table(monthly_totals, activity.aggregate_monthly_totals(events_df))


@pytest.mark.parametrize(
    "name", ["join_activity_stats", "movie_activity_stats", "movie_momentum"]
)
def test_hot_key_events_are_not_shuffled_with_broadcast_disabled(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(spreading, "POPULAR_FROM_ROWS", 1_000)
    ratings = [
        (n, 1 if n % 100 else n, n % 9 / 2, n * 500, n * 500) for n in range(20_000)
    ]
    inputs = write_inputs(
        tmp_path, movie_ratings=ratings, movies=[(1, "Hit (1970)", "Drama")]
    )
    with settings(spark, NO_BROADCAST_CONF), capture_shuffled_rows(spark) as counts:
        result = QUERIES[name](spark, inputs).toArrow()
    assert sum(counts) < 1_000
    assert_same_table(result, run_sql(build_standalone_sql(name), inputs))


def test_newly_aggregated_fact_skips_distinct_month_count(spark, awkward_inputs):
    assert "count(distinct" not in get_physical_plan(
        QUERIES["movie_activity_stats"](spark, awkward_inputs)
    )


def test_duplicate_month_in_stored_fact_counts_as_one_active_month(spark):
    schema = "movie_key int, month_key int, rating_count int, avg_rating double, tag_count int"
    fact_df = make_df(spark, schema, [(1, 200001, 2, 3.0, 0), (1, 200001, 1, 4.0, 1)])
    assert collect_rows(pruning.activity_stats(fact_df)) == [(1, 3, 1, 1, 3.5)]


def test_catalog_join_reuses_fact_partitioning(spark, tmp_path):
    ratings = [(n, n % 100, n % 9 / 2, n * 30_000, n * 30_000) for n in range(10_000)]
    movies = [(n, f"Film {n} (1970)", "Drama") for n in range(90)]
    inputs = write_inputs(tmp_path, movie_ratings=ratings, movies=movies)
    many_partitions_conf = {
        "spark.sql.shuffle.partitions": str(4 * spark.sparkContext.defaultParallelism)
    }
    with settings(
        spark, NO_BROADCAST_CONF | many_partitions_conf
    ), capture_shuffled_rows(spark) as counts:
        momentum = QUERIES["movie_momentum"](spark, inputs).toArrow()
    assert sum(counts) < 1.1 * len(ratings)
    assert_same_table(momentum, run_sql(build_standalone_sql("movie_momentum"), inputs))


def test_shuffle_input_has_four_columns_per_event(spark, awkward_inputs, capsys):
    QUERIES["movie_activity_stats"](spark, awkward_inputs).explain("formatted")
    assert re.findall(r"Exchange\nInput \[(\d+)\]", capsys.readouterr().out) == ["4"]


@pytest.mark.parametrize(
    "name", ["join_activity_stats", "filter_by_activity", "zero_fill_counts"]
)
def test_stats_join_reuses_aggregation_partitioning(
    spark, awkward_inputs, monkeypatch, name
):
    monkeypatch.setattr(spreading, "INPUT_BYTES_PER_TASK", 200)
    num_partitions = QUERIES["movie_activity_stats"](
        spark, awkward_inputs
    ).rdd.getNumPartitions()
    with settings(
        spark,
        NO_BROADCAST_CONF | {"spark.sql.shuffle.partitions": str(2 * num_partitions)},
    ):
        joined_df = QUERIES[name](spark, awkward_inputs)
        assert joined_df.rdd.getNumPartitions() == num_partitions
        assert_same_table(
            joined_df, run_sql(build_standalone_sql(name), awkward_inputs)
        )


@pytest.mark.parametrize("session", [{}, NO_BROADCAST_CONF])
def test_momentum_plan_has_two_sorts_and_no_broadcast(spark, awkward_inputs, session):
    with settings(spark, session):
        plan = get_physical_plan(QUERIES["movie_momentum"](spark, awkward_inputs))
    assert plan.count("Sort [") == 2
    assert "BroadcastExchange" not in plan
