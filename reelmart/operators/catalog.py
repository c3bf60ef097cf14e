"""Build the base movie dimension from the catalog and its external ID links."""

from pyspark.sql import DataFrame

from reelmart.functions.numeric import parse_bigint
from reelmart.functions.text import null_if_empty, primary_genre, extract_title_year


def parse_movie_catalog(movies: DataFrame) -> DataFrame:
    """Deduplicate catalog entries and derive the movie key, primary genre and release year."""
    entries = movies.select(
        "movie_id",
        null_if_empty("title").alias("title"),
        null_if_empty("genres").alias("genres"),
    ).distinct()
    return entries.selectExpr("movie_id AS movie_key", "*").withColumns(
        {
            "primary_genre": primary_genre("genres"),
            "release_year": extract_title_year("title"),
        }
    )


def get_primary_genres(movies: DataFrame) -> DataFrame:
    """Return the catalog's distinct ``movie_id`` and ``primary_genre`` pairs."""
    return movies.select(
        "movie_id", primary_genre("genres").alias("primary_genre")
    ).distinct()


def get_external_ids(links: DataFrame) -> DataFrame:
    """Return each movie's distinct pairs of numeric external IDs."""
    numeric_ids = links.select("movie_id", parse_bigint("imdb_id"), "tmdb_id")
    return numeric_ids.toDF("movie_id", "imdbId", "tmdbId").distinct()


def build_base_dimension(movies: DataFrame, links: DataFrame) -> DataFrame:
    """Build one row per movie and external ID pair. Only conflicting links duplicate a movie."""
    catalog = parse_movie_catalog(movies)
    joined = catalog.join(get_external_ids(links), "movie_id", "left")
    return joined.select(*catalog.columns, "imdbId", "tmdbId")
