"""Entry points for warehouse jobs and table queries, each run on a directory of raw inputs.

Jobs write tables under ``output_dir``, which defaults to a new directory in shared scratch storage.
"""

from datetime import date
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.dates import epoch_seconds, month_key
from reelmart.functions.documents import is_json_object
from reelmart.operators import activity, audit, conform, details, pruning, titles
from reelmart.operators.detail_history import build_change_history
from reelmart.operators.events import filter_by_arrival_time, get_affected_months
from reelmart.plans import detail_cache, incremental, releases
from reelmart.plans.build import STAGE_NAMES, Build
from reelmart.plans.drill import stop_and_resume
from reelmart.plans.views import Views
from reelmart.plans.warehouse import STAGING_TABLES, Warehouse
from reelmart.scaling.concurrent import run_concurrently
from reelmart.schemas import FACT_KEY, Star
from reelmart.settings import DEFAULT_MIN_RELEASE_YEAR, BuildSettings, PruneRules
from reelmart.sources.raw import RawInputs
from reelmart.sources.scratch import materialize, materialize_all, new_scratch_path

# Arrival dates on which the second and third loads start.
LOAD_STARTS = (date(2023, 1, 1), date(2023, 7, 1))
# Events arriving on or after this date are treated as new by the month-partitioned fact table.
NEW_LOAD_START = date(2023, 10, 1)


def build_star(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the base star schema from events and the catalog, and return its monthly fact table."""
    warehouse = _open_warehouse(spark, output_dir)
    Build(RawInputs(spark, data_dir), warehouse).run_stage("build_star")
    return warehouse.working("base", "fact_movie_month").read()


def enrich_with_imdb(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the movie dimension enriched from the four IMDb dumps."""
    views = Views(spark, data_dir)
    warehouse = _open_warehouse(spark, output_dir)
    warehouse.working("base", "dim_movie").replace(views.base_movies)
    Build(views.raw, warehouse).run_stage("enrich_with_imdb")
    return warehouse.working("titled", "dim_movie").read()


def prune_star(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: PruneRules = PruneRules(),
) -> DataFrame:
    """Write the star schema without low-activity movies and return the pruned fact table."""
    views = Views(spark, data_dir)
    warehouse = _open_warehouse(spark, output_dir)
    _store_star(warehouse, "titled", views.titled_movies, views.fact)
    Build(views.raw, warehouse, BuildSettings(rules)).run_stage("prune_star")
    return warehouse.working("pruned", "fact_movie_month").read()


def enrich_with_details(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the retained movies enriched from cached and newly landed documents."""
    views = Views(spark, data_dir)
    warehouse = _open_warehouse(spark, output_dir)
    warehouse.working("pruned", "dim_movie").replace(views.kept(views.titled_movies))
    Build(views.raw, warehouse).run_stage("enrich_with_details")
    return warehouse.working("detailed", "dim_movie").read()


def finalize_star(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Conform, export and audit the pruned star schema, then read back the movie export."""
    views = Views(spark, data_dir)
    warehouse = _open_warehouse(spark, output_dir)
    movies = views.detailed(views.kept(views.titled_movies))
    _store_star(warehouse, "detailed", movies, views.kept_fact)
    Build(views.raw, warehouse).run_stage("finalize_star")
    return warehouse.export("dim_movie").read()


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BuildSettings = BuildSettings(),
) -> DataFrame:
    """Run all five stages and return the three exports joined into a denormalized BI view."""
    warehouse = _open_warehouse(spark, output_dir)
    Build(RawInputs(spark, data_dir), warehouse, settings).run()
    return warehouse.published_view(
        *(
            "year_month",
            "quarter",
            "title",
            "primary_genre",
            "release_year",
            "runtime_minutes",
        ),
        *("director_name", "tmdb_original_language", "tmdb_primary_company"),
    )


def republish_star(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: PruneRules = PruneRules(min_total_ratings=10, min_active_months=12),
) -> DataFrame:
    """Publish the star schema, republish it with different pruning rules, and return the key diff.

    The second release is built from the stored unpruned star schema and replaces the first.
    Lifetime statistics and saved documents do not depend on the rules, so they are reused.
    """
    raw = RawInputs(spark, data_dir)
    warehouse = _open_warehouse(spark, output_dir)
    Build(raw, warehouse).run()
    keys_before = materialize(releases.get_published_keys(warehouse.published_star()))
    second_build = Build(raw, warehouse, BuildSettings(rules))
    for stage in STAGE_NAMES[STAGE_NAMES.index("prune_star") :]:
        second_build.run_stage(stage, reuse=True)
    return releases.diff_keys(
        keys_before, releases.get_published_keys(warehouse.published_star())
    )


def refresh_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    new_load_start: date = LOAD_STARTS[0],
) -> DataFrame:
    """Publish the star schema, apply an incremental load, and return each fact row's change type.

    The load contains the events landed since ``new_load_start`` and all responses. It is submitted
    twice to simulate a retry but applied only once. Earlier events are not reprocessed.
    """
    warehouse = _open_warehouse(spark, output_dir)
    event_inputs = ("movie_ratings", "movie_tags")
    is_new = f"landed_sec >= {epoch_seconds(new_load_start)}"
    initial_filters = dict.fromkeys(event_inputs, f"NOT {is_new}") | {
        "detail_responses": "false"
    }
    Build(
        RawInputs(spark, data_dir, conditions=initial_filters),
        warehouse,
        BuildSettings(load=1),
    ).run()
    fact = warehouse.export("fact_movie_month")
    fact_before = materialize(fact.read().drop("avg_rating"))
    # A stored table retains its previous versions, so this snapshot stays readable without a copy.
    movies_before = warehouse.working("pruned", "dim_movie").read()
    incremental_inputs = RawInputs(
        spark, data_dir, conditions=dict.fromkeys(event_inputs, is_new)
    )
    for _ in range(2):
        Build(incremental_inputs, warehouse, BuildSettings(load=2)).run(resume=True)
    changes = releases.with_fact_changes(fact.read(), fact_before, movies_before)
    return warehouse.with_published(
        changes,
        "year_month",
        "title",
        "release_year",
        "director_name",
        "tmdb_original_language",
    ).selectExpr("* EXCEPT (change, new_movie)", "change", "new_movie")


def resume_warehouse_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Interrupt and resume a build, then return each stage's row counts and attempt number."""
    root = output_dir or new_scratch_path(spark, "warehouse")
    return stop_and_resume(RawInputs(spark, data_dir), root).table_sizes()


def fact_movie_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rating count, average rating and tag count per movie and month, without writing."""
    return Views(spark, data_dir).fact


def dim_movie_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie catalog with primary genre, title year and external IDs."""
    return Views(spark, data_dir).base_movies


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months that have rating or tag events, with their calendar attributes."""
    events = Views(spark, data_dir).events
    return activity.build_month_dimension(
        events.select(month_key("event_sec").alias("month_key"))
    )


def monthly_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's monthly metrics joined with its catalog attributes."""
    views = Views(spark, data_dir)
    return activity.build_wide_monthly_table(views.fact, views.base_movies)


def write_stage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite only the wide monthly staging table and read it back."""
    table = _open_warehouse(spark, output_dir).staging("monthly_staging")
    table.replace(monthly_staging(spark, data_dir))
    return table.read()


def movie_activity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-movie lifetime statistics used for pruning."""
    return Views(spark, data_dir).stats


def lookup_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID and name of the first director of each title in the crew dump."""
    raw = RawInputs(spark, data_dir)
    directors = titles.extract_first_directors(raw["title_crew"])
    return titles.with_director_names(directors, raw["name_basics"], "director_ids")


def flatten_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the retained movies' detail documents into 13 typed columns."""
    views = Views(spark, data_dir)
    return details.flatten(views.documents(views.kept(views.base_movies)))


def export_staging_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the three staging tables as CSV for inspection and return the union of the exports."""
    exports = list(
        map(_open_warehouse(spark, output_dir).staging_export, STAGING_TABLES)
    )
    queries = monthly_staging, movie_activity_stats, flatten_details
    tables = materialize_all(*[query(spark, data_dir) for query in queries])
    run_concurrently(
        spark, **{e.table: partial(e.replace, df) for e, df in zip(exports, tables)}
    )
    labeled_dfs = [
        export.read().selectExpr(f"'{export.table}' AS table_name", "*")
        for export in exports
    ]
    return releases.union_tables(labeled_dfs)


def imdb_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IMDb match coverage metrics for the movie dimension."""
    movies = Views(spark, data_dir).titled_movies
    return movies.agg(*audit.title_coverage_metrics(movies))


def detail_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return detail, language and company coverage metrics for the retained movies."""
    views = Views(spark, data_dir)
    movies = views.detailed(views.kept(views.base_movies))
    return movies.agg(*audit.document_coverage_metrics(movies))


def pruning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the movies, fact rows and months removed by pruning."""
    views = Views(spark, data_dir)
    return audit.compute_pruning_impact(views.flagged_fact, views.base_movies)


def validate_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return audit metrics for the base star schema and for its final exported form."""
    views = Views(spark, data_dir)
    aggregated_fact = audit.aggregate_by_fact_key(views.flagged_fact, "kept")
    base_movies, base_fact = materialize_all(views.base_movies, aggregated_fact)
    retained_fact = base_fact.filter("kept")
    retained_movies = base_movies.join(
        retained_fact.select("movie_key").distinct(), "movie_key", "semi"
    )

    def audit_stage(stage: str, movies: DataFrame, fact: DataFrame) -> DataFrame:
        metrics = audit.audit_aggregated_star(
            Star(movies, activity.build_month_dimension(fact), fact)
        )
        return metrics.select(F.lit(stage).alias("stage"), "*")

    final_audit = audit_stage(
        "final", conform.conform_movies(retained_movies), retained_fact
    )
    return audit_stage("built", base_movies, base_fact).union(final_audit)


def orphan_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unpruned fact rows whose movie or month is missing from the pruned dimensions."""
    fact = materialize(Views(spark, data_dir).flagged_fact.drop("avg_rating"))
    retained_fact = fact.filter("kept")
    return audit.find_orphan_rows(Star(retained_fact, retained_fact, fact)).select(
        *FACT_KEY,
        "rating_count",
        "tag_count",
        "missing_movie",
        "missing_month",
        "in_catalog",
    )


def export_final_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the pruned fact table as sorted CSV and return its rows with their positions."""
    export = _open_warehouse(spark, output_dir).export("fact_movie_month")
    export.replace(Views(spark, data_dir).kept_fact)
    return export.read_ranked()


def filter_by_release_year(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_release_year: int = DEFAULT_MIN_RELEASE_YEAR,
) -> DataFrame:
    """Write the star schema pruned by activity and release year, and return the retained movies."""
    views = Views(spark, data_dir)
    warehouse = _open_warehouse(spark, output_dir)
    movies_with_year = titles.with_basics(views.base_movies, views.raw["title_basics"])
    _store_star(warehouse, "titled", movies_with_year, views.fact)
    settings = BuildSettings(PruneRules(min_release_year=min_release_year))
    Build(views.raw, warehouse, settings).run_stage("prune_star")
    retained_movies = warehouse.working("pruned", "dim_movie").read()
    return pruning.with_activity(
        retained_movies, warehouse.staging("movie_activity_stats").read()
    ).select(
        "movie_key",
        "imdbId",
        "tmdbId",
        "release_year",
        "total_ratings",
        "active_months",
    )


def filter_by_title_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie dimension, excluding entries linked to series, shorts or other non-films."""
    views = Views(spark, data_dir)
    movies_with_type = titles.with_source_title_type(
        views.base_movies, views.raw["title_basics"]
    )
    return pruning.drop_non_films(movies_with_type).select(
        "movie_key", "imdbId", "tmdbId", "title", "title_type"
    )


def pending_detail_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    force_refresh: bool = False,
) -> DataFrame:
    """Write and return the IDs to fetch: those required by retained movies but not yet cached."""
    views = Views(spark, data_dir)
    warehouse = _open_warehouse(spark, output_dir)
    required_ids = details.get_required_ids(views.kept(views.base_movies))
    if warehouse.cache.table.exists() and not force_refresh:
        required_ids = required_ids.join(warehouse.cache.read(), "tmdb_id", "anti")
    pending_table = warehouse.staging("pending_detail_ids")
    pending_table.replace(
        details.get_pending_ids(
            required_ids, views.raw["detail_documents"], force_refresh
        )
    )
    return pending_table.read()


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each detail service response as found, not found or failed."""
    return details.classify(RawInputs(spark, data_dir)["detail_responses"])


def upsert_detail_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge landed responses into the cache, preserving existing documents, and return it."""
    raw = RawInputs(spark, data_dir)
    warehouse = _open_warehouse(spark, output_dir)
    saved_documents = raw["detail_documents"]
    responses = raw["detail_responses"]
    warehouse.cache.adopt(saved_documents)
    warehouse.cache.merge(responses)
    failure_metrics = warehouse.staging("fetch_problems").replace(
        detail_cache.fetch_problems(saved_documents, responses),
        F.expr("count(if(problem = 'unreadable', 1, NULL)) AS unreadable_documents"),
        F.expr(
            "count(if(problem = 'all_calls_failed', 1, NULL)) AS ids_with_only_failed_calls"
        ),
    )
    warehouse.reports.add("fetch_problems", failure_metrics)
    return warehouse.cache.read()


def force_refresh_details(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest responses and return the cache with the action taken on each document."""
    raw = RawInputs(spark, data_dir)
    cache = _open_warehouse(spark, output_dir).cache
    cache.adopt(raw["detail_documents"])
    before = cache.read()
    cache.refresh(raw["detail_responses"])
    return detail_cache.with_actions(before, cache.read())


def detail_change_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return each ID's status, budget and revenue history with validity intervals."""
    history = _open_warehouse(spark, output_dir).staging("detail_history")
    history.replace(
        build_change_history(RawInputs(spark, data_dir)["detail_responses"])
    )
    return history.read()


def derive_first_list_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first company and country from each saved document using lenient parsing."""
    saved_documents = RawInputs(spark, data_dir)["detail_documents"]
    sanitized = saved_documents.withColumn(
        "payload", F.when(is_json_object("payload"), F.col("payload"))
    )
    return details.flatten_payload(sanitized, *details.FIRST_NAME_FIELDS, lenient=True)


def merge_late_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_starts: tuple[date, ...] = LOAD_STARTS,
) -> DataFrame:
    """Merge events into a stored fact table one load at a time and return the table.

    The last load is submitted twice to simulate a retry but applied only once.
    """
    events = Views(spark, data_dir).events
    fact = incremental.MergedFact(
        spark, f"{output_dir or new_scratch_path(spark, 'loads')}/merged_fact"
    )
    intervals = pairwise([None, *sorted(map(epoch_seconds, load_starts)), None])
    loads = list(
        enumerate(
            (filter_by_arrival_time(events, *interval) for interval in intervals),
            start=1,
        )
    )
    for load_id, load_events in [*loads, loads[-1]]:
        fact.merge(load_id, load_events)
    return fact.read()


def rebuild_touched_months(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    new_load_start: date = NEW_LOAD_START,
) -> DataFrame:
    """Write the fact table, rebuild month partitions affected by a new load, and compare counts."""
    events = Views(spark, data_dir).events
    cutoff = epoch_seconds(new_load_start)
    fact = incremental.PartitionedFact(
        spark, output_dir or new_scratch_path(spark, "months")
    )
    fact.rebuild(filter_by_arrival_time(events, None, cutoff))
    before = fact.read()
    affected_months = get_affected_months(filter_by_arrival_time(events, cutoff, None))
    fact.rebuild(events, affected_months)
    return incremental.summarize_restatements(before, fact.read(), affected_months)


def _open_warehouse(spark: SparkSession, output_dir: str | None) -> Warehouse:
    return Warehouse(spark, output_dir or new_scratch_path(spark, "warehouse"))


def _store_star(
    warehouse: Warehouse, state: str, dim_movie: DataFrame, fact: DataFrame
) -> None:
    """Write a stage's three input tables, without the auxiliary tables of upstream stages."""
    movie_table, month_table, fact_table = warehouse.working_tables(state)

    def write_fact_and_months() -> None:
        fact_table.replace(fact)
        month_table.replace(activity.build_month_dimension(fact_table.read()))

    run_concurrently(
        warehouse.spark,
        fact=write_fact_and_months,
        movies=lambda: movie_table.replace(dim_movie),
    )
