"""Test that shards are balanced and complete, with contiguous slots and a small edge cut."""

import random
import zlib
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st

from reelmart.llm import queries
from reelmart.llm.sharding.propagation import MoveGroup, approve_moves
from reelmart.llm.sharding.shards import ShardingConfig, plan_shards, write_shards
from tests.llm import corpus
from tests.support import make_df, collect_rows, get_sample_dir


def get_relative_shard_loads(plan):
    loads = Counter()
    slots_by_shard = defaultdict(list)
    for shard, slot, size in collect_rows(plan, "shard", "slot", "size"):
        loads[shard] += size
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    return [load * len(loads) / loads.total() for _, load in sorted(loads.items())]


def test_sample_shards_are_balanced_and_colocate_duplicates(spark):
    texts = dict(corpus.read_sample_rows("documents", "doc_id", "text"))
    plan = queries.balanced_shards(spark, get_sample_dir("odd")).toArrow()
    encoded = [
        (doc_id, (text or "").encode()) for doc_id, text in sorted(texts.items())
    ]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes") for doc_id, text in encoded
    ]
    assert collect_rows(plan, "doc_id", "size", "text_crc32", "law") == expected
    loads = get_relative_shard_loads(plan)
    assert len(loads) == 8 and 0.99 <= min(loads) and max(loads) <= 1.01
    assignments = {
        (texts[doc_id], shard)
        for doc_id, shard in collect_rows(plan, "doc_id", "shard")
    }
    assert len(assignments) == len(set(texts.values()))


def test_label_propagation_colocates_communities_within_load_bounds(spark):
    rng = random.Random(0)
    edges = [
        (n, n // 10 * 10 + rng.randrange(10), 50) for n in range(1200) for _ in range(4)
    ]
    input_edges = [*edges, (None, 1, 5), (1, 10**9, 5), (1, 700, None), (2, 700, -1)]
    docs = corpus.documents(spark, [(n, corpus.prose(n, 20)) for n in range(1200)])
    edges_df = make_df(spark, "doc_id bigint, other_id bigint, weight int", input_edges)
    plan = plan_shards(docs, edges_df, ShardingConfig(shards=4, slack=0.03)).toArrow()
    shard_by_doc = dict(collect_rows(plan, "doc_id", "shard"))
    assert sum(shard_by_doc[a] != shard_by_doc[b] for a, b, _ in edges) < 0.15 * len(
        edges
    )
    assert all(0.97 <= load <= 1.03 for load in get_relative_shard_loads(plan))


def test_heavily_duplicated_text_is_split_across_shards(spark):
    rows = [(n, corpus.prose(n if n % 3 else 0, 40)) for n in range(3000)]
    loads = get_relative_shard_loads(
        plan_shards(corpus.documents(spark, rows)).toArrow()
    )
    assert len(loads) == 8 and max(loads) - min(loads) <= 0.02


def test_edge_case_documents_round_trip(spark, tmp_path):
    rows = corpus.make_edge_case_documents()
    write_shards(
        corpus.documents(spark, rows), str(tmp_path / "out"), sharding=ShardingConfig(3)
    )
    written = spark.read.parquet(str(tmp_path / "out"))
    assert collect_rows(written, "doc_id", "text") == corpus.sort_rows(rows)
    assert set(collect_rows(written, "shard")) == {(0,), (1,), (2,)}


@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.integers(1, 2), st.integers(1, 30)), max_size=30
    )
)
def test_approved_moves_respect_load_bounds(moves):
    move_groups = [
        MoveGroup(index, origin, (origin + offset) % 3, size, 1 + index % 4)
        for index, (origin, offset, size) in enumerate(moves)
    ]
    approved, loads = approve_moves(move_groups, [80, 100, 120], (90, 110))
    assert 80 <= loads[0] <= 110 and 90 <= loads[1] <= 110 and 90 <= loads[2] <= 120
    load_delta = sum(
        move.size * ((move.destination == 1) - (move.origin == 1)) for move in approved
    )
    assert loads[1] == 100 + load_delta and sum(loads) == 300


def test_empty_input(spark):
    assert plan_shards(corpus.documents(spark, [])).collect() == []
