"""Skew-handling helpers match the standard results and produce plans that distribute the load."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelmart.directory import QUERIES
from reelmart.plain_sql import build_standalone_sql
from reelmart.scaling import joins, running
from reelmart.scaling.concurrent import run_concurrently
from reelmart.scaling.ranking import top_per_group
from tests.support import (
    assert_same_table,
    make_df,
    get_physical_plan,
    collect_rows,
    run_sql,
    settings,
)

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
}
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def skewed(spark):
    return spark.range(0, 150_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 997) AS key", "id"
    )


def test_skew_join_splits_hot_key_between_aggregations(spark, skewed):
    with settings(spark, LARGE_DATA_CONF):
        joined_df = joins.join_lookup(skewed, skewed.groupBy("key").count(), "key")
        result = joined_df.groupBy("key").agg(F.expr("sum(id * count)"))
        assert len(result.collect()) == 997
        assert "skew=true" in get_physical_plan(result)


def test_null_keys_match_only_in_null_safe_join(spark):
    df = make_df(spark, "key bigint", [(1,), (None,)])
    lookup_df = make_df(spark, "key bigint, name string", [(1, "one"), (None, "none")])
    assert collect_rows(joins.join_lookup(df, lookup_df, "key")) == [(1, "one")]
    assert (
        len(collect_rows(joins.join_lookup(df, lookup_df, "key", null_safe=True))) == 2
    )


@pytest.mark.parametrize("size", [997, joins.MAX_BROADCAST_ROWS + 1])
def test_sized_lookup_is_broadcast_only_within_row_limit(spark, skewed, size):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        joined_df = joins.join_sized_lookup(
            skewed, skewed.groupBy("key").count(), size, "key"
        )
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == (size == 997)


def test_top_per_group_applies_limit_before_shuffle(skewed):
    plan = get_physical_plan(top_per_group(skewed, ["key"], ["id"], 3))
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]


@pytest.mark.parametrize("blocks_wanted", [1, 8, 60])
def test_running_columns_match_standard_window(spark, monkeypatch, blocks_wanted):
    rng = random.Random(2)
    rows = [
        (rng.choice([1, 1, None, n]), n, rng.choice([None] * 9 + [n]))
        for n in range(600)
    ]
    df = make_df(spark, "key bigint, time bigint, value bigint", rows)
    if blocks_wanted > 1:
        monkeypatch.setattr(running, "WHOLE_GROUP_ROWS", 10)
    with settings(
        spark, {**NO_COALESCE_CONF, "spark.sql.shuffle.partitions": str(blocks_wanted)}
    ):
        blocks = running.split_skewed_groups(df, ["key"], ["time"])
    if blocks_wanted > 1:
        assert (
            blocks.groupBy("key", running.BLOCK_COLUMN)
            .count()
            .filter("count > 100")
            .isEmpty()
        )

    value = F.col("value")
    window = Window.partitionBy("key").orderBy("time")
    result = running.with_running_columns(
        blocks, ["key"], ["time"], {"total": value}, {"last": value}
    )
    expected = df.select(
        "*",
        F.zeroifnull(F.sum(value).over(window)).alias("total"),
        F.last(value, True)
        .over(window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("last"),
    )
    assert_same_table(result.drop(running.BLOCK_COLUMN), expected)


@pytest.mark.parametrize(
    "name",
    [
        "box_office_returns",
        "detail_change_history",
        "latest_ratings",
        "rating_at_tag_time",
        "rating_distribution",
    ],
)
def test_splitting_groups_preserves_query_results(
    spark, monkeypatch, awkward_inputs, name
):
    monkeypatch.setattr(running, "WHOLE_GROUP_ROWS", 1)
    with settings(spark, NO_COALESCE_CONF):
        result = QUERIES[name](spark, awkward_inputs)
        assert_same_table(result, run_sql(build_standalone_sql(name), awkward_inputs))


def test_fact_query_shuffles_once_and_prunes_unused_columns(spark, sample_inputs):
    plan = get_physical_plan(QUERIES["fact_movie_month"](spark, sample_inputs))
    assert plan.count("Exchange") == 1
    assert "tag:string" not in plan and "user_id" not in plan


def test_title_type_filter_is_pushed_down(spark, sample_inputs):
    assert "EqualTo(title_type,movie)" in get_physical_plan(
        QUERIES["imdb_coverage"](spark, sample_inputs)
    )


def test_run_concurrently_raises_after_other_actions_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            bad=lambda: 1 / 0,
            good=lambda: results.append(spark.range(3).count()),
        )
    assert results == [3]
