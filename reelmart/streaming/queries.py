"""Entry points that backfill each streaming job from raw inputs, restarting between loads."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.sources.raw import RawInputs
from reelmart.sources.scratch import new_scratch_path
from reelmart.streaming.details import LatestDetailsJob
from reelmart.streaming.landing import DeduplicateRatingsJob, TaggedRatingsJob
from reelmart.streaming.qualification import MovieQualificationJob
from reelmart.streaming.replay import replay
from reelmart.streaming.rollups import (
    GenreActivityJob,
    MonthCloseJob,
    MonthlyFactJob,
    TrendingMoviesJob,
)
from reelmart.streaming.sessions import UserSessionsJob


def stream_fact_movie_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the monthly fact table incrementally from the rating and tag streams."""
    return replay(
        MonthlyFactJob(spark, _folder(spark, output_dir)), RawInputs(spark, data_dir)
    )


def stream_dedupe_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the rating stream, deduplicating redelivered events."""
    return replay(
        DeduplicateRatingsJob(spark, _folder(spark, output_dir)),
        RawInputs(spark, data_dir),
    )


def stream_genre_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate daily rating activity by genre for a live dashboard."""
    raw_inputs = RawInputs(spark, data_dir)
    return replay(
        GenreActivityJob(spark, _folder(spark, output_dir), raw_inputs["movies"]),
        raw_inputs,
    )


def stream_month_close(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute monthly metrics at close (three days after month end) and restated for late ratings."""
    return replay(
        MonthCloseJob(spark, _folder(spark, output_dir)), RawInputs(spark, data_dir)
    )


def stream_trending_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the five most rated movies in each four-week window, sliding weekly."""
    return replay(
        TrendingMoviesJob(spark, _folder(spark, output_dir)), RawInputs(spark, data_dir)
    )


def stream_user_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group each user's ratings and tags into sessions."""
    return replay(
        UserSessionsJob(spark, _folder(spark, output_dir)), RawInputs(spark, data_dir)
    )


def stream_tagged_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each tag to ratings for the same user and movie within one hour."""
    return replay(
        TaggedRatingsJob(spark, _folder(spark, output_dir)), RawInputs(spark, data_dir)
    )


def stream_detail_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each film's latest details from the response stream."""
    return replay(
        LatestDetailsJob(spark, _folder(spark, output_dir)), RawInputs(spark, data_dir)
    )


def stream_movie_qualification(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit each movie once, when it first meets the warehouse's activity thresholds."""
    raw_inputs = RawInputs(spark, data_dir)
    return replay(
        MovieQualificationJob(spark, _folder(spark, output_dir), raw_inputs["movies"]),
        raw_inputs,
    )


def _folder(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or new_scratch_path(spark, "stream")
