"""The five build stages. Each reads stored tables, writes its outputs and returns a report."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from reelmart.operators import (
    activity,
    audit,
    catalog,
    conform,
    details,
    pruning,
    titles,
)
from reelmart.operators.events import union_events
from reelmart.plans.reuse import StepRunner
from reelmart.plans.warehouse import STAGING_TABLES, CsvWorkingTable, Warehouse
from reelmart.scaling.concurrent import run_concurrently
from reelmart.scaling.joins import join_lookup
from reelmart.scaling.spreading import repartition_by_key
from reelmart.schemas import FACT_MOVIE_MONTH, Star
from reelmart.settings import BuildSettings
from reelmart.sources.raw import RawInputs
from reelmart.sources.scratch import ScratchTable
from reelmart.sources.stored import StoredTable
from reelmart.sources.title_dumps import DUMP_NAMES


def build_base(
    raw: RawInputs, warehouse: Warehouse, settings: BuildSettings, steps: StepRunner
) -> dict:
    """Aggregate events into the monthly fact table and build both dimensions and the wide table."""
    base_table = partial(warehouse.working, "base")
    fact = _build_full_fact(
        union_events(raw["movie_ratings"], raw["movie_tags"]), warehouse, settings
    )
    dim_movie = catalog.build_base_dimension(raw["movies"], raw["movie_links"])
    write_metrics = run_concurrently(
        raw.spark,
        dim_movie=lambda: steps.run(
            "describe_movies",
            lambda: base_table("dim_movie").replace(dim_movie),
            tables=[base_table("dim_movie")],
            inputs=["movies", "movie_links"],
        ),
        fact_movie_month=lambda: _store_fact(base_table("fact_movie_month"), fact),
    )
    stored_fact = base_table("fact_movie_month").read()
    months = write_metrics["fact_movie_month"]["months"]
    wide_df = activity.build_wide_monthly_table(
        stored_fact, base_table("dim_movie").read()
    )
    write_metrics |= run_concurrently(
        raw.spark,
        dim_date=lambda: base_table("dim_date").replace(
            activity.build_month_dimension(months)
        ),
        monthly_staging=lambda: warehouse.staging("monthly_staging").replace(wide_df),
    )
    return {"rows": {name: metrics["rows"] for name, metrics in write_metrics.items()}}


def _build_full_fact(
    events: DataFrame, warehouse: Warehouse, settings: BuildSettings
) -> DataFrame:
    """Build the fact table from ``events``, merging with previous loads if a load number is set.

    Only an incrementally built warehouse stores the exact sums needed to merge another load.
    """
    is_incremental = warehouse.loads.table.exists()
    if settings.load is None and not is_incremental:
        return activity.build_monthly_fact(events)
    if settings.load is None:
        raise ValueError(
            "this warehouse is built from loads, so the events need a load number"
        )
    if not is_incremental and warehouse.staging("monthly_staging").exists():
        raise ValueError(
            "this warehouse was built without a load number, so it can take no load"
        )
    warehouse.loads.merge(settings.load, events)
    return warehouse.loads.read().select(*FACT_MOVIE_MONTH)


def _store_fact(table: StoredTable | CsvWorkingTable, fact: DataFrame) -> dict:
    """Write a fact table and return ``rows`` (the count) and ``months`` (a month key DataFrame).

    Both are collected during the write. The calendar bounds the number of distinct months.
    """
    metrics = table.replace(
        fact,
        F.expr("collect_set(month_key) AS months"),
        F.expr("count(month_key) AS dated"),
    )
    month_keys = sorted(metrics["months"])
    if metrics["dated"] < metrics["rows"]:
        month_keys.append(None)
    months = pa.table({"month_key": pa.array(month_keys, pa.int64())})
    return {
        "rows": metrics["rows"],
        "months": fact.sparkSession.createDataFrame(months),
    }


def add_titles(
    raw: RawInputs, warehouse: Warehouse, settings: BuildSettings, steps: StepRunner
) -> dict:
    """Enrich the movie dimension from the IMDb dumps."""
    source = warehouse.working("base", "dim_movie")
    target = warehouse.working("titled", "dim_movie")
    enriched_movies = titles.enrich_movies(
        source.read(), *[raw[dump] for dump in DUMP_NAMES]
    )
    metrics = steps.run(
        "look_up_titles",
        lambda: target.replace(
            enriched_movies, *audit.title_coverage_metrics(enriched_movies)
        ),
        tables=[source, target],
        inputs=DUMP_NAMES,
    )
    return {"rows": {"dim_movie": metrics.pop("rows")}, "coverage": metrics}


def remove_inactive(
    raw: RawInputs, warehouse: Warehouse, settings: BuildSettings, steps: StepRunner
) -> dict:
    """Drop low-activity movies, then their fact rows, then any unreferenced months."""
    star = warehouse.working_star("titled")
    stats = warehouse.staging("movie_activity_stats")
    counts_before = steps.run(
        "measure_activity",
        partial(_store_stats, stats, star),
        tables=[*warehouse.working_tables("titled"), stats],
    )

    movie_table, month_table, fact_table = warehouse.working_tables("pruned")
    movie_metrics = movie_table.replace(
        pruning.prune_movies(star.dim_movie, stats.read(), settings.pruning)
    )
    fact_metrics = _store_fact(
        fact_table,
        pruning.filter_fact_by_movies(star.fact_movie_month, movie_table.read()),
    )
    results = run_concurrently(
        raw.spark,
        months=lambda: month_table.replace(
            pruning.drop_unused_months(star.dim_date, fact_metrics["months"])
        ),
        grain=lambda: audit.count_grain_violations(fact_table.read()).first().asDict(),
    )
    write_metrics = {
        "dim_movie": movie_metrics,
        "fact_movie_month": fact_metrics,
        "dim_date": results["months"],
    }
    counts_after = {name: metrics["rows"] for name, metrics in write_metrics.items()}
    return {
        "rows": counts_after,
        "changes": audit.compare_row_counts(counts_before, counts_after),
        "grain": results["grain"],
    }


def _store_stats(stats: StoredTable, star: Star) -> dict[str, int]:
    """Write per-movie lifetime statistics and return the row count of each star table."""
    observation = Observation()
    # One row per movie and month limits skew, and counting distinct months needs no extra shuffle.
    partitioned_fact = repartition_by_key(star.fact_movie_month, "movie_key")
    stats_df = pruning.activity_stats(
        partitioned_fact.observe(observation, F.expr("count(*) AS rows"))
    )

    def write_stats_and_count_facts() -> int:
        stats.replace(stats_df)
        return observation.get["rows"]

    return run_concurrently(
        stats_df.sparkSession,
        dim_movie=star.dim_movie.count,
        dim_date=star.dim_date.count,
        fact_movie_month=write_stats_and_count_facts,
    )


def add_details(
    raw: RawInputs, warehouse: Warehouse, settings: BuildSettings, steps: StepRunner
) -> dict:
    """Update the detail cache for the retained movies and use it to enrich the movie dimension."""
    retained_movies = warehouse.working("pruned", "dim_movie").read()
    required_ids = details.get_required_ids(retained_movies).select("tmdb_id")
    responses = join_lookup(raw["detail_responses"], required_ids, "tmdb_id", "semi")
    steps.run(
        "adopt_documents",
        lambda: warehouse.cache.adopt(raw["detail_documents"]),
        tables=[warehouse.cache],
        inputs=["detail_documents"],
    )
    if settings.force_refresh:
        warehouse.cache.refresh(responses)
    else:
        warehouse.cache.merge(responses)

    details_table = warehouse.staging("tmdb_movies")
    details_table.replace(
        details.flatten(warehouse.cache.read().join(required_ids, "tmdb_id", "semi"))
    )
    enriched_movies = details.with_details(retained_movies, details_table.read())
    metrics = warehouse.working("detailed", "dim_movie").replace(
        enriched_movies, *audit.document_coverage_metrics(enriched_movies)
    )
    return {"rows": {"dim_movie": metrics.pop("rows")}, "coverage": metrics}


def publish(
    raw: RawInputs, warehouse: Warehouse, settings: BuildSettings, steps: StepRunner
) -> dict:
    """Conform and export the star schema, then audit it. Audit findings never block the export."""
    star = conform.conform_star(warehouse.working_star("detailed"))
    scratch_movies = ScratchTable(star.dim_movie)
    star = star._replace(dim_movie=scratch_movies.rows)
    exports = {
        name: (warehouse.export(name), df) for name, df in star._asdict().items()
    }
    for name in STAGING_TABLES if settings.staging_csv else ():
        if warehouse.staging(name).exists():
            exports[name] = (
                warehouse.staging_export(name),
                warehouse.staging(name).read(),
            )
    write_tasks = {
        name: partial(export.replace, df, settings.single_file_exports)
        for name, (export, df) in exports.items()
    }
    export_dirs = run_concurrently(raw.spark, **write_tasks)
    metrics = audit.audit_star(star).first().asDict()
    scratch_movies.discard()
    row_counts = (metrics["movie_rows"], metrics["month_rows"], metrics["fact_rows"])
    return {
        "rows": dict(zip(star._fields, row_counts)),
        "audit": metrics,
        "folders": export_dirs,
    }


class Stage(NamedTuple):
    """A build stage: its name, its function, and the raw inputs and settings it depends on."""

    name: str
    run: Callable[[RawInputs, Warehouse, BuildSettings, StepRunner], dict]
    inputs: tuple[str, ...] = ()
    settings: tuple[str, ...] = ()


STAGES = (
    Stage(
        "build_star",
        build_base,
        inputs=("movie_ratings", "movie_tags", "movies", "movie_links"),
        settings=("load",),
    ),
    Stage("enrich_with_imdb", add_titles, DUMP_NAMES),
    Stage("prune_star", remove_inactive, settings=("pruning",)),
    Stage(
        "enrich_with_details",
        add_details,
        inputs=("detail_documents", "detail_responses"),
        settings=("force_refresh",),
    ),
    Stage("finalize_star", publish, settings=("single_file_exports", "staging_csv")),
)
