"""Packed records are delivered as complete groups, regardless of how many groups share a task."""

import numpy as np
import pytest

from reelmart.llm.core import tasks
from tests.support import collect_rows

NUM_GROUPS = 11


@pytest.mark.parametrize("receivers", [3, NUM_GROUPS])
def test_map_groups_processes_one_complete_group_per_call(
    spark, monkeypatch, receivers
):
    monkeypatch.setattr(tasks, "MAX_RECEIVING_TASKS", receivers)

    def pack_batches(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield tasks.pack_records(ids, ids % NUM_GROUPS)

    def aggregate_group(ids):
        return {"least": [ids.min()], "total": [ids.sum()]}

    packed_df = tasks.map_partitions(
        spark.range(0, 5000, 1, 4), pack_batches, tasks.PACKED_RECORDS_SCHEMA
    )
    sums_df = tasks.map_groups(
        packed_df,
        NUM_GROUPS,
        np.dtype("<i8"),
        aggregate_group,
        "least bigint, total bigint",
    )
    actual = sums_df.selectExpr("*", "spark_partition_id() AS task").toArrow()
    expected = [
        (group, sum(range(group, 5000, NUM_GROUPS))) for group in range(NUM_GROUPS)
    ]
    assert collect_rows(actual, "least", "total") == expected
    assert len(set(collect_rows(actual, "task"))) == receivers
