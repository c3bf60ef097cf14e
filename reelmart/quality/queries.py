"""Data quality jobs, each run against a raw input directory."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.functions.documents import is_json_object
from reelmart.operators.conform import conform_movies
from reelmart.plans.views import Views
from reelmart.quality import events, links
from reelmart.quality.profile import profile_columns
from reelmart.sources.raw import RawInputs
from reelmart.sources.scratch import new_scratch_path


def quarantine_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid and invalid events separately; return the invalid ones with violation flags."""
    views = Views(spark, data_dir)
    target_dir = output_dir or new_scratch_path(spark, "screening")
    return events.quarantine_invalid_events(
        views.events, views.raw["movies"], target_dir
    )


def reconcile_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each month's raw events into exported, pruned and unknown-movie counts."""
    views = Views(spark, data_dir)
    return events.reconcile_counts(views.events, views.flagged_fact)


def pruning_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much data each of 30 pruning threshold combinations would retain."""
    views = Views(spark, data_dir)
    return events.sweep_thresholds(views.stats, views.raw["movies"])


def release_year_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movies whose sources disagree on the release year, which suggests a wrong link."""
    views = Views(spark, data_dir)
    documents = views.raw["detail_documents"].filter(is_json_object("payload"))
    return links.find_year_conflicts(
        views.base_movies, views.raw["title_basics"], documents
    )


def match_unlinked_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose an IMDb title for each movie without a valid link by fuzzy matching name and year."""
    raw = RawInputs(spark, data_dir)
    return links.propose_links(raw["movies"], raw["movie_links"], raw["title_basics"])


def profile_dim_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and cardinality of each published movie dimension column."""
    views = Views(spark, data_dir)
    return profile_columns(
        conform_movies(views.detailed(views.kept(views.titled_movies)))
    )
