"""Enrich the movie dimension from the title dumps.

Every step accepts dumps as raw text or as landed, typed tables. Each overwrites the columns it
supplies, so enrichment is idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.text import first_entry, format_title_key
from reelmart.scaling.joins import join_lookup
from reelmart.sources.title_dumps import cast_dump_columns

FILM_TYPE = "movie"


def filter_feature_films(title_basics: DataFrame) -> DataFrame:
    """Return typed rows for feature films, excluding series, episodes and shorts."""
    return cast_dump_columns(title_basics.filter(f"title_type = '{FILM_TYPE}'"))


def select_film_basics(title_basics: DataFrame) -> DataFrame:
    """Select each film's type, adult flag, year, runtime and genres, using dimension column names."""
    return filter_feature_films(title_basics).selectExpr(
        "tconst AS imdb_tconst",
        "title_type",
        "is_adult",
        "start_year AS imdb_start_year",
        "runtime_minutes",
        "genres AS imdb_genres",
    )


def select_title_scores(title_ratings: DataFrame) -> DataFrame:
    """Select each title's average rating and vote count, using dimension column names."""
    return cast_dump_columns(title_ratings).selectExpr(
        "tconst AS imdb_tconst",
        "average_rating AS imdb_avg_rating",
        "num_votes AS imdb_num_votes",
    )


def extract_first_directors(title_crew: DataFrame) -> DataFrame:
    """Extract the ID of the first director listed for each title."""
    crew = cast_dump_columns(title_crew).select("tconst", first_entry("directors"))
    return crew.toDF("imdb_tconst", "director_ids")


def with_director_names(
    df: DataFrame, name_basics: DataFrame, join_key: str
) -> DataFrame:
    """Add ``director_name`` by looking up the person ID in the ``join_key`` column."""
    names = cast_dump_columns(name_basics).selectExpr(
        f"nconst AS {join_key}", "primary_name AS director_name"
    )
    return join_lookup(df.drop("director_name"), names, join_key, "left")


def with_basics(dim_movie: DataFrame, title_basics: DataFrame) -> DataFrame:
    """Add the linked film's basics and fill missing release years from its start year."""
    return _with_filled_year(
        _with_title_columns(dim_movie, select_film_basics(title_basics))
    )


def with_scores(dim_movie: DataFrame, title_ratings: DataFrame) -> DataFrame:
    """Add the linked title's average rating and vote count, regardless of title type."""
    return _with_title_columns(dim_movie, select_title_scores(title_ratings))


def with_directors(
    dim_movie: DataFrame, title_crew: DataFrame, name_basics: DataFrame
) -> DataFrame:
    """Add the linked title's first director. Names are looked up only for linked titles."""
    with_director_ids = _with_title_columns(
        dim_movie, extract_first_directors(title_crew)
    )
    return with_director_names(with_director_ids, name_basics, "director_ids")


def with_effective_genres(dim_movie: DataFrame) -> DataFrame:
    """Add ``effective_genres`` from the catalog's genres, falling back to the dump's."""
    return dim_movie.drop("effective_genres").selectExpr(
        "*", "coalesce(genres, imdb_genres) AS effective_genres"
    )


def with_source_title_type(dim_movie: DataFrame, title_basics: DataFrame) -> DataFrame:
    """Add the linked title's type, including non-film types that :func:`with_basics` leaves null."""
    title_types = cast_dump_columns(title_basics.select("tconst", "title_type"))
    return _with_title_columns(
        dim_movie, title_types.withColumnRenamed("tconst", "imdb_tconst")
    )


def enrich_movies(
    dim_movie: DataFrame,
    title_basics: DataFrame,
    title_ratings: DataFrame,
    title_crew: DataFrame,
    name_basics: DataFrame,
) -> DataFrame:
    """Enrich each movie from all four dumps without adding or dropping rows.

    Most titles match no movie, so each dump is first filtered to the linked titles. The dumps are
    joined on their unique key, and the dimension, whose keys may be skewed, is joined only once.
    """
    join_key = "imdb_tconst"
    lookup = linked_keys = (
        dim_movie.select(format_title_key("imdbId").alias(join_key)).dropna().distinct()
    )
    for dump in (
        select_film_basics(title_basics),
        select_title_scores(title_ratings),
        extract_first_directors(title_crew),
    ):
        lookup = lookup.join(dump.join(linked_keys, join_key, "semi"), join_key, "left")
    title_attributes = with_director_names(lookup, name_basics, "director_ids")
    return with_effective_genres(
        _with_filled_year(_with_title_columns(dim_movie, title_attributes))
    )


def _with_filled_year(dim_movie: DataFrame) -> DataFrame:
    return dim_movie.withColumn(
        "release_year", F.coalesce("release_year", "imdb_start_year")
    )


def _with_title_columns(dim_movie: DataFrame, lookup: DataFrame) -> DataFrame:
    lookup_columns = [name for name in lookup.columns if name != "imdb_tconst"]
    keyed_movies = dim_movie.drop(*lookup_columns).withColumn(
        "imdb_tconst", format_title_key("imdbId")
    )
    return join_lookup(keyed_movies, lookup, "imdb_tconst", "left")
