"""Test that approximate aggregates and samples stay within their documented error bounds."""

import math

import numpy as np
import pandas as pd
import pytest

from reelmart.analytics import queries, sketches
from reelmart.analytics.audience import sample_users
from reelmart.plans.views import Views
from tests.support import collect_rows, run_reference_sql


@pytest.fixture(params=["sample_inputs", "awkward_inputs"])
def inputs(request):
    return request.getfixturevalue(request.param)


def test_audience_estimates(spark, inputs):
    events = run_reference_sql("stacked_events", inputs).merge(
        run_reference_sql("described_movies", inputs)
    )
    months = events.month_key.astype(str)
    periods = {
        "month": months.str[:4] + "-" + months.str[4:],
        "year": months.str[:4],
        "all": "all",
    }
    group_keys = ["primary_genre", "grain", "period"]
    exact = (
        pd.concat(
            events.assign(grain=grain, period=period)
            for grain, period in periods.items()
        )
        .groupby(group_keys, dropna=False, as_index=False)
        .agg(rows=("user_id", "size"), people=("user_id", "nunique"))
    )
    merged = (
        queries.approx_audience_rollup(spark, inputs)
        .toPandas()
        .merge(exact, "outer", group_keys)
    )
    error = (merged.users - merged.people).abs()
    assert (merged.events == merged.rows).all()
    assert (error <= np.maximum(0.05 * merged.people, 2)).all()


def test_quantile_estimates(spark, inputs):
    ratings = run_reference_sql("stacked_events", inputs).query("kind == 'rating'")
    estimates = collect_rows(queries.approx_activity_quantiles(spark, inputs))
    assert len(estimates) == (ratings.month_key // 100).nunique() * 3 * 6
    populations = {}
    for year, rows in ratings.groupby(ratings.month_key // 100):
        populations[year, "movie_ratings"] = rows.movie_id.value_counts().values
        populations[year, "user_ratings"] = rows.user_id.value_counts().values
        populations[year, "landing_delay"] = (rows.landed_sec - rows.event_sec).values
    for year, measure, percentile, size, estimate in estimates:
        values = populations[year, measure]
        assert size == len(values) and estimate in values
        assert (values < estimate).sum() <= (percentile / 100 + 0.002) * size + 1
        assert (values <= estimate).sum() >= (percentile / 100 - 0.002) * size - 1


def test_frequent_tag_estimates(spark, inputs):
    tags = run_reference_sql("cleaned_tags", inputs)
    years = pd.to_datetime(tags.event_sec, unit="s").dt.year
    exact = tags.groupby([years, "tag"]).size()
    totals = years.value_counts()
    estimates = collect_rows(queries.approx_frequent_tags(spark, inputs))
    for year, tag, year_rows, estimated_count in estimates:
        assert year_rows == totals[year] and exact[year, tag] >= 0.003 * year_rows
        assert abs(estimated_count - exact[year, tag]) <= math.ceil(0.001 * year_rows)
    heavy_hitters = {
        key for key, count in exact.items() if count >= 0.005 * totals[key[0]]
    }
    assert heavy_hitters and heavy_hitters <= {row[:2] for row in estimates}


def test_finds_frequent_tags_when_cardinality_exceeds_sketch_capacity(spark):
    tag_expr = "if(id % 100 < 3, 'common' || id % 100, if(id % 1000 = 5, 'rare', 'once' || id)) AS tag"
    tags_df = spark.range(0, 10 * sketches.MAX_TRACKED_TAGS, 1, 2).selectExpr(
        tag_expr, "0L AS event_sec"
    )
    actual = dict(collect_rows(sketches.estimate_frequent_tags(tags_df), "tag", "uses"))
    assert actual == pytest.approx(
        {f"common{number}": 1_000 for number in range(3)}, abs=100
    )


def test_extract_contains_full_history_for_ten_percent_of_users(spark, inputs):
    events = run_reference_sql("stacked_events", inputs)
    extract = queries.sample_user_extract(spark, inputs).toPandas()
    sampled_user_ids = set(extract.user_id)
    total_users = events.user_id.nunique()
    assert abs(len(sampled_user_ids) - total_users / 10) <= 1.5 * math.sqrt(total_users)
    assert (extract.pop("weight") == 10).all()
    expected = events[events.user_id.isin(sampled_user_ids)][extract.columns]
    assert sorted(map(repr, extract.values.tolist())) == sorted(
        map(repr, expected.values.tolist())
    )

    tag_sample_df = sample_users(
        Views(spark, inputs).events.where("NOT is_rating").repartition(5)
    )
    assert set(tag_sample_df.toPandas().user_id) == sampled_user_ids & set(
        events.query("kind == 'tag'").user_id
    )
