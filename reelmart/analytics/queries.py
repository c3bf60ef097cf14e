"""The analyses, each run from a folder of raw inputs.

To run one on a warehouse that is already built, pass its tables to the function called here.
"""

from pyspark.sql import DataFrame, SparkSession

from reelmart.analytics import (
    audience,
    breakdowns,
    popularity,
    reception,
    sketches,
    tags,
    trends,
)
from reelmart.operators.catalog import parse_movie_catalog, get_primary_genres
from reelmart.operators.events import clean_tags, current_ratings
from reelmart.plans.views import Views
from reelmart.sources.raw import RawInputs
from reelmart.sources.scratch import new_scratch_path
from reelmart.sources.stored import overwrite_table


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse's headline figures by month, quarter, year and decade."""
    return trends.aggregate_by_period(Views(spark, data_dir).kept_fact)


def genre_month_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each primary genre's monthly figures, with its share and the figure a year earlier."""
    views = Views(spark, data_dir)
    return trends.aggregate_by_genre_and_month(
        views.kept_fact, parse_movie_catalog(views.raw["movies"])
    )


def language_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each original language's yearly share of attention, its rank and its reception."""
    views = Views(spark, data_dir)
    return trends.aggregate_by_language_and_year(
        views.kept_fact, views.attributes("tmdb_original_language")
    )


def movie_age_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attention and reception by years since release, for each release decade."""
    views = Views(spark, data_dir)
    return trends.aggregate_by_movie_age(
        views.kept_fact, views.attributes("release_year")
    )


def all_genre_reception(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly figures under every genre of a movie, with a total that counts nothing twice."""
    views = Views(spark, data_dir)
    return trends.aggregate_by_exploded_genre(
        views.kept_fact, views.attributes("effective_genres")
    )


def top_movies_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's ten most rated movies, with their places in the month before."""
    views = Views(spark, data_dir)
    return popularity.rank_movies_by_month(
        views.kept_fact, parse_movie_catalog(views.raw["movies"])
    )


def movie_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each movie's gapless monthly series, with change, trailing-year and cumulative figures."""
    return popularity.compute_rolling_metrics(Views(spark, data_dir).kept_fact)


def popularity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The months in which an established movie drew five times its usual ratings."""
    return popularity.detect_rating_spikes(Views(spark, data_dir).kept_fact)


def popularity_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year by year, how strongly ratings gather on a few hits instead of the long tail."""
    return popularity.compute_rating_concentration(
        RawInputs(spark, data_dir)["movie_ratings"]
    )


def dashboard_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store and return every subtotal over genre, language, release decade and year."""
    views = Views(spark, data_dir)
    movies = views.attributes("primary_genre", "tmdb_original_language", "release_year")
    cube = breakdowns.build_subtotal_cube(views.kept_fact, movies)
    return overwrite_table(
        cube, f"{output_dir or new_scratch_path(spark, 'marts')}/dashboard_cube"
    )


def director_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directors compared by the popularity, engagement and reception of their movies."""
    views = Views(spark, data_dir)
    movies = views.attributes("director_name", "imdb_avg_rating", "release_year")
    return breakdowns.aggregate_by_director(views.kept_fact, movies)


def cross_source_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """By genre, how well the audience agrees with the scores of the two outside catalogs."""
    views = Views(spark, data_dir)
    movies = views.attributes("primary_genre", "imdb_avg_rating", "tmdb_vote_average")
    return breakdowns.compute_score_agreement(views.kept_fact, movies)


def box_office_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production companies and countries compared by budgets, revenues and returns."""
    views = Views(spark, data_dir)
    movies = views.attributes(
        "tmdbId",
        "tmdb_budget",
        "tmdb_revenue",
        "tmdb_primary_company",
        "tmdb_primary_country",
    )
    return breakdowns.aggregate_returns_by_producer(views.kept(movies))


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current rating per user and movie, showing where users changed their minds."""
    return reception.get_latest_ratings_with_previous(
        RawInputs(spark, data_dir)["movie_ratings"]
    )


def weighted_top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each genre's 25 best movies, by a mean that is shrunk when raters are few."""
    raw = RawInputs(spark, data_dir)
    current = current_ratings(raw["movie_ratings"])
    return reception.rank_movies_by_genre(current, get_primary_genres(raw["movies"]))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole spread of each movie's ratings, which tells divisive movies from average ones."""
    return reception.compute_rating_distribution(
        current_ratings(RawInputs(spark, data_dir)["movie_ratings"])
    )


def rating_at_tag_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tag beside what the tagger and the whole audience then thought of the movie."""
    raw = RawInputs(spark, data_dir)
    return reception.join_ratings_as_of_tag_time(
        raw["movie_ratings"], raw["movie_tags"]
    )


def monthly_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's active, new, retained and returning users."""
    return audience.count_monthly_active_users(Views(spark, data_dir).events)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each month's new users still rate or tag in later months."""
    return audience.compute_cohort_retention(Views(spark, data_dir).events)


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's activity, favourite genre and strictness compared with the crowd."""
    views = Views(spark, data_dir)
    current = current_ratings(views.raw["movie_ratings"])
    return audience.build_user_dimension(
        views.events, current, get_primary_genres(views.raw["movies"])
    )


def sample_user_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store and return the complete histories of a repeatable tenth of the users."""
    extract = audience.sample_users(Views(spark, data_dir).events)
    return overwrite_table(
        extract, f"{output_dir or new_scratch_path(spark, 'marts')}/user_extract"
    )


def top_tags_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most widely used tags of each movie."""
    return tags.get_top_tags(clean_tags(RawInputs(spark, data_dir)["movie_tags"]))


def distinctive_genre_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty tags that most set each primary genre apart from the rest of the catalog."""
    raw = RawInputs(spark, data_dir)
    return tags.get_distinctive_tags(
        clean_tags(raw["movie_tags"]), get_primary_genres(raw["movies"])
    )


def approx_audience_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store monthly audience sketches by genre, and estimate every period's audience from them."""
    views = Views(spark, data_dir)
    monthly = sketches.build_audience_sketches(
        views.events, get_primary_genres(views.raw["movies"])
    )
    path = f"{output_dir or new_scratch_path(spark, 'marts')}/audience_sketches"
    return sketches.estimate_audience_by_period(overwrite_table(monthly, path))


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated yearly quantiles of movie activity, user activity and landing delay."""
    return sketches.estimate_activity_quantiles(
        RawInputs(spark, data_dir)["movie_ratings"]
    )


def approx_frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each year's most used tags, with estimated counts."""
    return sketches.estimate_frequent_tags(
        clean_tags(RawInputs(spark, data_dir)["movie_tags"])
    )
