"""Entry points that train each model from a directory of raw inputs.

Model and baseline metrics are written to ``output_dir``, which defaults to a new subdirectory of
the shared scratch directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelmart.functions.documents import is_json_object
from reelmart.models import (
    forecast,
    genres,
    offsets,
    revenue,
    segments,
    suspicion,
    themes,
)
from reelmart.operators.catalog import get_primary_genres
from reelmart.operators.events import clean_tags, current_ratings
from reelmart.plans.views import Views
from reelmart.sources.raw import RawInputs
from reelmart.sources.reports import ReportLog
from reelmart.sources.scratch import materialize, new_scratch_path
from reelmart.sources.stored import overwrite_table

FORECAST_CUTOFF = date(2023, 10, 1)


def debiased_movie_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's rating adjusted for user bias."""
    return offsets.compute_debiased_scores(
        current_ratings(RawInputs(spark, data_dir)["movie_ratings"])
    )


def forecast_movie_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = FORECAST_CUTOFF,
) -> DataFrame:
    """Forecast each established movie's next-quarter rating count from data before ``cutoff``."""
    views = Views(spark, data_dir)
    forecasts, metrics = forecast.forecast_ratings(
        views.fact_by_movie, views.raw["movies"], cutoff
    )
    ReportLog(spark, _folder(spark, output_dir)).add("forecast_errors", metrics)
    return forecasts


def predict_primary_genre(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each tagged movie's primary genre from its tags, leaving out its own label."""
    raw = RawInputs(spark, data_dir)
    tags = clean_tags(raw["movie_tags"])
    labels = get_primary_genres(raw["movies"])
    predictions, metrics = genres.infer_genres(tags, labels)
    ReportLog(spark, _folder(spark, output_dir)).add("genre_accuracy", metrics)
    return predictions


def predict_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return an out-of-sample revenue prediction for each movie with a budget."""
    documents = RawInputs(spark, data_dir)["detail_documents"].filter(
        is_json_object("payload")
    )
    predictions, metrics = revenue.estimate_revenues(documents)
    ReportLog(spark, _folder(spark, output_dir)).add("revenue_errors", metrics)
    return predictions


def audience_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster active users into eight segments, and write the segment sizes and centroids."""
    raw = RawInputs(spark, data_dir)
    profiles = segments.build_genre_profiles(
        raw["movie_ratings"], get_primary_genres(raw["movies"])
    )
    users, centroids = segments.segment_users(profiles)
    overwrite_table(centroids, f"{_folder(spark, output_dir)}/segment_centres")
    return users


def tag_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tagged movie's distribution over themes, which are finer-grained than genres."""
    return themes.extract_movie_themes(
        clean_tags(RawInputs(spark, data_dir)["movie_tags"])
    )


def suspicious_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every account for bot-like or manipulative behaviour."""
    raw = RawInputs(spark, data_dir)
    return suspicion.score_accounts(raw["movie_ratings"], raw["movie_tags"])


def trusted_movie_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's mean rating with and without suspicious accounts."""
    raw = RawInputs(spark, data_dir)
    latest_ratings = materialize(
        current_ratings(raw["movie_ratings"]).drop("event_sec")
    )
    accounts = suspicion.score_accounts(
        raw["movie_ratings"], raw["movie_tags"], latest_ratings
    )
    return suspicion.compute_trusted_scores(latest_ratings, accounts)


def _folder(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or new_scratch_path(spark, "models")
