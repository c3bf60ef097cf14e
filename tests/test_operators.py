"""Check build operator invariants, and audit a star schema containing every type of violation."""

import re

import pytest

from reelmart.operators import audit, conform, details, pruning, titles
from reelmart.plans.detail_cache import DetailCache
from reelmart.plans.views import Views
from reelmart.quality.events import VIOLATION_FLAGS, quarantine_invalid_events
from reelmart.schemas import DIM_MOVIE, FACT_MOVIE_MONTH, Star
from reelmart.settings import PruneRules
from reelmart.sources.reports import ReportLog
from reelmart.sources.stored import StoredTable
from reelmart.sources.title_dumps import DUMP_NAMES, cast_dump_columns
from tests.support import (
    assert_same_table,
    make_df,
    get_physical_plan,
    collect_rows,
    settings,
    capture_write_plans,
)

FACT_SCHEMA = ", ".join(map(" ".join, FACT_MOVIE_MONTH.items()))


@pytest.fixture(scope="module")
def views(spark, awkward_inputs):
    return Views(spark, awkward_inputs)


def test_audit_counts_every_violation_type(spark):
    movies = [(1, "A", "Drama"), (1, "A", "Unknown"), (6, None, None), (7, "", "War")]
    facts = [
        *[(1, 200001, 1, 3.0, 0)] * 3,
        (6, 200001, 0, None, 1),
        (None, 200001, -1, 0.4, 0),
        (99, None, 1, 5.1, -1),
        (7, 200002, 1, 5.0, 0),
    ]
    star = Star(
        make_df(spark, "movie_key bigint, title string, primary_genre string", movies),
        make_df(spark, "month_key bigint", [(200001,), (None,)]),
        make_df(spark, FACT_SCHEMA, facts),
    )
    assert audit.audit_star(star).first().asDict() == {
        "duplicate_fact_rows": 2,
        "null_movie_keys": 1,
        "null_month_keys": 1,
        "orphan_movie_rows": 2,
        "orphan_month_rows": 2,
        "negative_rating_counts": 1,
        "negative_tag_counts": 1,
        "means_below_min": 1,
        "means_above_max": 1,
        "missing_titles": 2,
        "missing_primary_genres": 1,
        "movie_rows": 4,
        "month_rows": 2,
        "fact_rows": 7,
    }


def test_tolerates_missing_optional_columns(spark):
    rows = [("x", "", "2.0", "9"), ("y", "B", "2", None), ("z", "C", "2", "10")]
    raw_df = make_df(
        spark, "note string, title string, movie_key string, imdbId string", rows
    )
    movies = conform.conform_movies(raw_df)
    assert movies.columns == ["movie_key", "title", "imdbId"]
    assert collect_rows(movies) == [(2, None, 9)]
    assert tuple(movies.agg(*audit.document_coverage_metrics(movies)).first()) == (
        1,
        *[0] * 8,
    )
    with pytest.raises(ValueError, match="movie_key"):
        conform.conform_movies(raw_df.drop("movie_key"))


def test_enrichment_from_landed_dumps_is_idempotent(views):
    enriched_once = views.titled_movies
    enriched_twice = titles.enrich_movies(
        enriched_once, *[cast_dump_columns(views.raw[dump]) for dump in DUMP_NAMES]
    )
    assert_same_table(enriched_twice, enriched_once)


def test_detail_enrichment_is_idempotent(views):
    enriched_once = views.detailed(views.base_movies)
    assert_same_table(views.detailed(enriched_once), enriched_once)


def test_on_demand_attributes_match_published_dimension(views):
    published_df = conform.conform_movies(views.detailed(views.titled_movies))
    assert_same_table(views.attributes(*DIM_MOVIE), published_df)


def test_dimension_is_shuffled_once_on_title_key(spark, views):
    movies = spark.createDataFrame(views.base_movies.toArrow())
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        enriched_df = titles.enrich_movies(
            movies, *[views.raw[dump] for dump in DUMP_NAMES]
        )
        plan = spark._jvm.PythonSQLUtils.explainString(
            enriched_df._jdf.queryExecution(), "formatted"
        )
    assert len(re.findall(r"Exchange\nInput .*movie_key", plan)) == 1


def test_documents_are_filtered_by_id_before_parsing(spark, views, tmp_path):
    cache = DetailCache(spark, str(tmp_path))
    cache.adopt(views.raw["detail_documents"])
    with capture_write_plans() as plans:
        cache.adopt(views.raw["detail_documents"])
        cache.merge(views.raw["detail_responses"])
    for plan in [*plans, get_physical_plan(views.documents(views.base_movies))]:
        operators = " ".join(re.findall(r"from_json|Left(?:Semi|Anti)|FileScan", plan))
        assert "from_json Left" in operators and "from_json FileScan" not in operators


def test_flatten_payload_handles_json_edge_cases(spark):
    # Synthetic cases: company list, budget, expected company (strict, lenient), expected budget.
    cases = [
        (
            '[{"name":"A"},{"id":1,"id":2}]',
            "9007199254740993.0",
            "A",
            "A",
            9007199254740993,
        ),
        (
            '[ {"id":1,"id":2,"name":" B "}, 5]',
            "12.0000000000000000001",
            " B ",
            "B",
            None,
        ),
        (
            '[ "{\\"name\\": \\"C\\"}"]',
            "9.007199254740993E15",
            None,
            '{"name": "C"}',
            2**53 + 1,
        ),
        ('"[{\\"name\\": \\"D\\"}]"', '{"a":{"b":1,"b":2}}', None, None, None),
        ('{"name":"E","budget":1}', '"12.0"', None, None, 12),
        ('[[{"name":"F"}]]', "-0.0", None, None, 0),
        ('[7, {"name":"G"}]', "1e19", None, "7", None),
        ('[{"name":8}]', "[1.5]", "8", "8", None),
        ('[null, "H"]', "null", None, None, None),
        ('""', "1", None, None, 1),
    ]
    template = (
        '{{"production_companies": {}, "budget" : {}, "title": "budget\\": 1.5"}}'
    )
    documents = make_df(
        spark, "detail_documents", enumerate(template.format(*case) for case in cases)
    )
    strict_df = details.flatten_payload(documents, "primary_company", "budget", "title")
    assert collect_rows(strict_df) == [
        (n, c[2], c[4], 'budget": 1.5') for n, c in enumerate(cases)
    ]
    lenient_df = details.flatten_payload(documents, "primary_company", lenient=True)
    assert collect_rows(lenient_df) == [
        (tmdb_id, case[3]) for tmdb_id, case in enumerate(cases)
    ]


@pytest.mark.parametrize(
    "rules",
    [PruneRules(25, 2), PruneRules(1, 12), PruneRules(0, 0), PruneRules(1, 1, 2000)],
)
def test_pruned_views_match_prune_star(spark, awkward_inputs, rules):
    views = Views(spark, awkward_inputs, rules)
    movies_with_basics = titles.with_basics(
        views.base_movies, views.raw["title_basics"]
    )
    pruned_star = pruning.prune_star(
        views.star._replace(dim_movie=movies_with_basics), rules
    )
    assert_same_table(views.kept(movies_with_basics), pruned_star.dim_movie)
    assert_same_table(views.kept_fact, pruned_star.fact_movie_month)


def test_pruning_leaves_no_orphans_and_is_idempotent(spark, views):
    pruned_star = Star(
        *[spark.createDataFrame(df.toArrow()) for df in pruning.prune_star(views.star)]
    )
    assert audit.find_orphan_rows(pruned_star).isEmpty()
    for actual, expected in zip(pruning.prune_star(pruned_star), pruned_star):
        assert_same_table(actual, expected)


def test_forced_refresh_lists_all_requested_ids(spark):
    requested_ids = make_df(
        spark, "tmdb_id bigint, movies bigint", [(1, 1), (2, 1), (3, 2)]
    )
    documents = make_df(spark, "detail_documents", [(1, "{}"), (2, "{")])
    pending_ids = details.get_pending_ids(requested_ids, documents, refresh=True)
    assert collect_rows(pending_ids) == [
        (1, "refresh", 1),
        (2, "unreadable", 1),
        (3, "missing", 2),
    ]


def test_every_event_is_either_clean_or_quarantined(spark, views, tmp_path):
    quarantine_df = quarantine_invalid_events(
        views.events, views.raw["movies"], str(tmp_path)
    ).toPandas()
    validated_df = StoredTable(spark, f"{tmp_path}/screened_events").read().toPandas()
    assert validated_df.deliveries.sum() == views.events.count()
    assert len(validated_df) == views.events.drop("landed_sec").distinct().count()
    assert (
        validated_df[list(VIOLATION_FLAGS)].any(axis=1)
        == (validated_df.status == "quarantined")
    ).all()
    report = ReportLog(spark, str(tmp_path)).latest("event_faults")
    assert all(
        report[flag] == quarantine_df[flag].sum() > 0 for flag in VIOLATION_FLAGS
    )
