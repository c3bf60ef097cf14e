"""A refresh diffs only numeric fact columns and aggregates movies with an explicit partition count."""

import re

from reelmart.directory import QUERIES
from tests.support import get_physical_plan, settings, capture_write_plans


def test_titles_are_joined_after_fact_comparison(spark, awkward_inputs):
    with capture_write_plans() as plans:
        refreshed_df = QUERIES["refresh_warehouse"](spark, awkward_inputs)
    assert re.search(
        r"hashpartitioning\(movie_key#\w+, \d+\), REPARTITION_BY_NUM", "".join(plans)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        last_join = next(
            line
            for line in get_physical_plan(refreshed_df).splitlines()
            if "Join" in line
        )
    assert "Inner" in last_join and "month_key" not in last_join
