"""Individual pipeline steps, each run against a raw input directory without a warehouse.

Use these queries to trace data lineage: each returns the output of one step, usually alongside
the source columns it was derived from.
"""

from pyspark.sql import DataFrame, SparkSession

from reelmart.functions import dates, numeric, text
from reelmart.operators import (
    activity,
    audit,
    catalog,
    conform,
    details,
    pruning,
    titles,
)
from reelmart.plans.views import Views
from reelmart.schemas import FACT_KEY
from reelmart.sources.exports import sort_for_export
from reelmart.sources.raw import RawInputs
from reelmart.sources.title_dumps import cast_dump_columns

# Composite key of the working movie dimension: the movie key plus both external IDs.
_DIM_MOVIE_ROW_KEY = ("movie_key", "imdbId", "tmdbId")


def bucket_events_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with the start date of its UTC month."""
    events = Views(spark, data_dir).events.withColumn(
        "month_key", dates.month_key("event_sec")
    )
    month_start = dates.month_start("month_key").alias("month_start")
    return events.select("is_rating", "user_id", "movie_id", "event_sec", month_start)


def ratings_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count and mean rating per movie and month."""
    ratings = Views(spark, data_dir).events.filter("is_rating")
    return activity.build_monthly_fact(ratings).drop("tag_count")


def tags_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tags per movie and month."""
    tags = Views(spark, data_dir).events.filter("NOT is_rating")
    return activity.build_monthly_fact(tags).select(*FACT_KEY, "tag_count")


def join_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings, non-null ratings and tags per movie and month."""
    return activity.aggregate_monthly_totals(Views(spark, data_dir).events).drop(
        "rating_micros"
    )


def distinct_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct months with any activity."""
    return Views(spark, data_dir).star.dim_date.select("month_key", "month_start")


def derive_primary_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog row's genre list and the primary genre derived from it."""
    movies = RawInputs(spark, data_dir)["movies"].drop("title")
    return movies.withColumn("primary_genre", text.primary_genre("genres"))


def derive_title_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog row's title and the release year extracted from it."""
    movies = RawInputs(spark, data_dir)["movies"].drop("genres")
    return movies.withColumn("release_year", text.extract_title_year("title"))


def assign_movie_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog entry with its warehouse key, before links are joined."""
    return catalog.parse_movie_catalog(RawInputs(spark, data_dir)["movies"])


def coerce_integer_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each link's raw IMDb ID and its parsed integer value."""
    links = RawInputs(spark, data_dir)["movie_links"].drop("tmdb_id")
    return links.withColumn("imdbId", numeric.parse_bigint("imdb_id"))


def join_movie_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie with its external IDs, which are null for unlinked movies."""
    return Views(spark, data_dir).base_movies.select(
        "movie_id", "title", "imdbId", "tmdbId"
    )


def distinct_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct dimension rows per movie; conflicting records give a count above one."""
    movies = Views(spark, data_dir).base_movies
    return (
        movies.groupBy("movie_key").count().withColumnRenamed("count", "dimension_rows")
    )


def normalize_null_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title dump's string columns with missing-value markers converted to null."""
    basics = RawInputs(spark, data_dir)["title_basics"]
    return cast_dump_columns(basics.drop("is_adult", "start_year", "runtime_minutes"))


def coerce_double_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's raw average rating and its parsed double value."""
    scores = RawInputs(spark, data_dir)["title_ratings"].drop("num_votes")
    return scores.withColumn("imdb_avg_rating", numeric.parse_double("average_rating"))


def filter_feature_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the title dump to feature films."""
    return titles.filter_feature_films(RawInputs(spark, data_dir)["title_basics"])


def project_title_basics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lookup of type, adult flag, year, runtime and genres by title key."""
    return titles.select_film_basics(RawInputs(spark, data_dir)["title_basics"])


def project_title_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lookup of IMDb rating and vote count by title key."""
    return titles.select_title_scores(RawInputs(spark, data_dir)["title_ratings"])


def derive_first_director(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lookup of the first director's ID by title key."""
    return titles.extract_first_directors(RawInputs(spark, data_dir)["title_crew"])


def derive_title_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dimension row with its join key for the title dumps."""
    movies = Views(spark, data_dir).base_movies.select(*_DIM_MOVIE_ROW_KEY)
    return movies.withColumn("imdb_tconst", text.format_title_key("imdbId"))


def join_title_basics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the base dimension with the title basics only."""
    views = Views(spark, data_dir)
    return titles.with_basics(views.base_movies, views.raw["title_basics"])


def join_title_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the base dimension with the IMDb rating and vote count only."""
    views = Views(spark, data_dir)
    return titles.with_scores(views.base_movies, views.raw["title_ratings"])


def join_title_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the base dimension with the first director only."""
    views = Views(spark, data_dir)
    crew = views.raw["title_crew"]
    names = views.raw["name_basics"]
    return titles.with_directors(views.base_movies, crew, names)


def effective_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dimension row's catalog, IMDb and effective genre lists."""
    movies = titles.with_effective_genres(join_title_basics(spark, data_dir))
    return movies.select(
        *_DIM_MOVIE_ROW_KEY, "genres", "imdb_genres", "effective_genres"
    )


def backfill_year_from_imdb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dimension row's title year, IMDb start year and resolved release year."""
    title_year = text.extract_title_year("title").alias("title_year")
    movies = join_title_basics(spark, data_dir)
    return movies.select(
        *_DIM_MOVIE_ROW_KEY, title_year, "imdb_start_year", "release_year"
    )


def join_activity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each movie's lifetime activity stats to the base dimension."""
    views = Views(spark, data_dir)
    return views.with_activity(views.base_movies)


def zero_fill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime counts for every catalog movie, zero-filled for movies without events."""
    views = Views(spark, data_dir)
    movie_stats = views.with_activity(catalog.parse_movie_catalog(views.raw["movies"]))
    return movie_stats.select("movie_key", *pruning.ACTIVITY_COUNTS)


def filter_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies that meet the activity thresholds, with their activity stats."""
    return join_activity_stats(spark, data_dir).filter(pruning.active_movie_condition())


def drop_activity_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pruned movie dimension."""
    views = Views(spark, data_dir)
    return views.kept(views.titled_movies)


def prune_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pruned fact table."""
    return Views(spark, data_dir).kept_fact


def prune_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pruned month dimension."""
    return pruning.prune_star(Views(spark, data_dir).star).dim_date


def filter_linked_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained movies whose TMDB details can be requested."""
    views = Views(spark, data_dir)
    return details.get_linked_movies(views.kept(views.base_movies))


def distinct_detail_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the TMDB IDs referenced by retained movies, with the movie count per ID."""
    views = Views(spark, data_dir)
    return details.get_required_ids(views.kept(views.base_movies))


def join_movie_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the unpruned base dimension with the TMDB detail fields only."""
    views = Views(spark, data_dir)
    return views.detailed(views.base_movies)


def backfill_year_from_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dimension row's TMDB release date and its year before and after backfill."""
    base_movies = join_title_basics(spark, data_dir).selectExpr(
        "*", "release_year AS earlier_year"
    )
    movies = Views(spark, data_dir).detailed(base_movies)
    return movies.select(
        *_DIM_MOVIE_ROW_KEY, "earlier_year", "tmdb_release_date", "release_year"
    )


def dedupe_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the base dimension by movie key, resolving conflicting links."""
    return conform.deduplicate_movies(Views(spark, data_dir).base_movies)


def conform_dim_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the full, unpruned catalog to the published movie dimension schema."""
    views = Views(spark, data_dir)
    return conform.conform_movies(views.detailed(views.titled_movies))


def conform_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform all active months to the published month dimension schema."""
    return conform.conform_months(Views(spark, data_dir).star.dim_date)


def conform_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the unpruned fact table to its published schema."""
    return conform.conform_facts(Views(spark, data_dir).fact)


def order_for_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the pruned fact table in export order: by month, then by movie."""
    return sort_for_export(Views(spark, data_dir).kept_fact, "fact_movie_month")


def star_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each table of the base star schema."""
    return audit.count_star_rows(Views(spark, data_dir).star)


def fact_grain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate and null keys in the fact table."""
    return audit.count_grain_violations(Views(spark, data_dir).fact)


def measure_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows with a negative count or an out-of-range mean rating."""
    fact = Views(spark, data_dir).fact
    return fact.agg(*audit.count_range_violations(fact))


def attribute_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dimension rows missing a title and rows missing a primary genre."""
    movies = Views(spark, data_dir).base_movies
    return movies.agg(*audit.count_missing_attributes(movies))
