"""Column names and types for the raw inputs and the published star schema.

A schema is an ordered mapping from column name to Spark SQL type.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

Schema = Mapping[str, str]


class Star(NamedTuple):
    """The dimension and fact tables of the warehouse's star schema."""

    dim_movie: DataFrame
    dim_date: DataFrame
    fact_movie_month: DataFrame


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def string_schema(*names: str) -> Schema:
    """Build a schema in which every column is a string."""
    return dict.fromkeys(names, "string")


RAW_SCHEMAS: Mapping[str, Schema] = {
    "movie_ratings": {
        "user_id": "bigint",
        "movie_id": "bigint",
        "rating": "double",
        "event_sec": "bigint",
        "landed_sec": "bigint",
    },
    "movie_tags": {
        "user_id": "bigint",
        "movie_id": "bigint",
        "tag": "string",
        "event_sec": "bigint",
        "landed_sec": "bigint",
    },
    "movies": {"movie_id": "bigint", "title": "string", "genres": "string"},
    "movie_links": {"movie_id": "bigint", "imdb_id": "string", "tmdb_id": "bigint"},
    "title_basics": string_schema(
        "tconst",
        "title_type",
        "primary_title",
        "original_title",
        "is_adult",
        "start_year",
        "runtime_minutes",
        "genres",
    ),
    "title_ratings": string_schema("tconst", "average_rating", "num_votes"),
    "title_crew": string_schema("tconst", "directors"),
    "name_basics": string_schema("nconst", "primary_name"),
    "detail_documents": {"tmdb_id": "bigint", "payload": "string"},
    "detail_responses": {
        "response_id": "bigint",
        "tmdb_id": "bigint",
        "fetched_sec": "bigint",
        "http_status": "int",
        "body": "string",
    },
    "rating_drops": string_schema("file_name", "file_text"),
}

FACT_MOVIE_MONTH: Schema = {
    "movie_key": "bigint",
    "month_key": "bigint",
    "rating_count": "bigint",
    "avg_rating": "double",
    "tag_count": "bigint",
}

FACT_KEY = ["movie_key", "month_key"]

DIM_DATE: Schema = {
    "month_key": "bigint",
    "month_start": "date",
    "year": "bigint",
    "month_number": "bigint",
    "month_name": "string",
    "quarter": "string",
    "year_month": "string",
    "decade": "bigint",
}

DIM_MOVIE: Schema = {
    "movie_key": "bigint",
    "movie_id": "bigint",
    "title": "string",
    "primary_genre": "string",
    "genres": "string",
    "release_year": "bigint",
    "imdbId": "bigint",
    "imdb_tconst": "string",
    "tmdbId": "bigint",
    "title_type": "string",
    "is_adult": "bigint",
    "runtime_minutes": "bigint",
    "imdb_start_year": "bigint",
    "imdb_genres": "string",
    "imdb_avg_rating": "double",
    "imdb_num_votes": "bigint",
    "director_name": "string",
    "effective_genres": "string",
    "tmdb_title": "string",
    "tmdb_release_date": "string",
    "tmdb_original_language": "string",
    "tmdb_popularity": "double",
    "tmdb_budget": "bigint",
    "tmdb_revenue": "bigint",
    "tmdb_status": "string",
    "tmdb_vote_average": "double",
    "tmdb_vote_count": "bigint",
    "tmdb_primary_company": "string",
    "tmdb_primary_country": "string",
}

STAR_SCHEMAS: Mapping[str, Schema] = {
    "dim_movie": DIM_MOVIE,
    "dim_date": DIM_DATE,
    "fact_movie_month": FACT_MOVIE_MONTH,
}

# Between stages, the movie dimension carries a few internal columns that are not published.
WORKING_SCHEMAS: Mapping[str, Schema] = {
    **STAR_SCHEMAS,
    "dim_movie": {
        **DIM_MOVIE,
        "director_ids": "string",
        "tmdb_id": "bigint",
        "tmdb_fetch_status": "string",
    },
}
