"""Test that the largest aggregations scale partition counts with input size and never coalesce."""

import re

import pytest

from reelmart.directory import QUERIES
from reelmart.scaling import spreading
from tests.support import get_physical_plan, capture_write_plans

GROUP_KEY_BY_QUERY = {
    "user_profiles": "user_id",
    "forecast_movie_activity": "movie_key",
    "audience_segments": "user_id",
    "stream_trending_movies": "movie_id",
    "validate_star": "movie_key",
    "export_staging_csv": "movie_key",
    "filter_by_activity": "movie_key",
    "join_activity_stats": "movie_key",
    "movie_activity_stats": "movie_key",
    "suspicious_raters": "user_id",
    "export_final_csv": "movie_key",
    "movie_momentum": "movie_key",
}


def test_partition_count_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(spreading, "INPUT_BYTES_PER_TASK", 800)
    cores = spark.sparkContext.defaultParallelism
    for num_partitions in (2 * cores, 4 * cores):
        grouped_df = (
            spreading.repartition_by_key(spark.range(100 * num_partitions), "id")
            .groupBy("id")
            .count()
        )
        assert grouped_df.rdd.getNumPartitions() == num_partitions


@pytest.mark.parametrize("name", GROUP_KEY_BY_QUERY)
def test_aggregations_use_explicit_partition_count(spark, awkward_inputs, name):
    with capture_write_plans() as plans:
        plans.append(get_physical_plan(QUERIES[name](spark, awkward_inputs)))
    repartition_pattern = (
        rf"hashpartitioning\({GROUP_KEY_BY_QUERY[name]}#\w+, \d+\), REPARTITION_BY_NUM"
    )
    assert re.search(repartition_pattern, "".join(plans))
