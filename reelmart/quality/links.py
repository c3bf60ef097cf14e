"""Detection of incorrect links to external catalogs, and fuzzy matching for missing links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.dates import year_of_iso_date
from reelmart.functions.text import MISSING_MARKER, normalize_name
from reelmart.operators import catalog, details, titles
from reelmart.scaling.joins import join_lookup
from reelmart.sources.scratch import materialize_all

# Cap the segments per name so that the cost stays linear in the length of long names.
MAX_NAME_SEGMENTS = 128


def find_year_conflicts(
    base_movies: DataFrame, title_basics: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return dimension rows whose title, IMDb dump and TMDB document disagree on release year."""
    detail_years = details.flatten_payload(documents, "release_date").select(
        F.expr("tmdb_id AS tmdbId"),
        year_of_iso_date("release_date").alias("detail_year"),
    )
    movies = base_movies.selectExpr("*", "release_year AS title_year")
    year_cols = "title_year, imdb_start_year, detail_year"
    return (
        join_lookup(
            titles.with_basics(movies, title_basics), detail_years, "tmdbId", "left"
        )
        .filter(f"greatest({year_cols}) > least({year_cols})")
        .selectExpr(
            "movie_key",
            "imdbId",
            "tmdbId",
            "title_year",
            "imdb_start_year AS dump_year",
            "detail_year",
            f"coalesce({year_cols}) AS release_year",
            f"try_subtract(greatest({year_cols}), least({year_cols})) AS spread",
        )
    )


def propose_links(
    movies: DataFrame, links: DataFrame, title_basics: DataFrame
) -> DataFrame:
    """Match movies that have a year but no IMDb ID to films within one edit and one year.

    Returns the candidate count and the best match, ranked by edit distance, year gap, then key.
    Both sides are first deduplicated by name and year, so a common name is compared only once.
    """
    linked = catalog.get_external_ids(links).filter("imdbId IS NOT NULL")
    title_without_year = "left(title, length(title) - length('(1995)'))"
    unlinked = (
        catalog.parse_movie_catalog(movies)
        .filter("release_year IS NOT NULL")
        .join(linked, "movie_id", "anti")
        .select(
            "movie_id",
            "release_year",
            normalize_name(f"nullif({title_without_year}, r'{MISSING_MARKER}')").alias(
                "name"
            ),
        )
    )
    films = (
        titles.filter_feature_films(title_basics)
        .groupBy(normalize_name("primary_title").alias("film_name"), "start_year")
        .agg(F.expr("count(*) AS namesakes"), F.expr("min(tconst) AS tconst"))
    )
    unlinked, films = materialize_all(unlinked, films)
    queries = unlinked.select("name", "release_year").filter("name != ''").distinct()
    best_matches = (
        _find_fuzzy_matches(
            queries, films.filter("film_name != '' AND start_year IS NOT NULL")
        )
        .groupBy("name", "release_year")
        .agg(
            F.expr("sum(namesakes) AS candidates"),
            F.expr("min(struct(edits, year_gap, tconst)) AS best"),
        )
    )
    return join_lookup(
        unlinked, best_matches, ["name", "release_year"], "left"
    ).selectExpr(
        "movie_id",
        "nvl(candidates, 0) AS candidates",
        "best.tconst",
        "best.edits",
        "best.year_gap",
    )


def _find_fuzzy_matches(queries: DataFrame, films: DataFrame) -> DataFrame:
    """Find pairs within one edit and one year, using an equi-join on blocking keys.

    A single edit affects only one segment of the film's name, so both names share the prefix and
    suffix around that segment. Edit distance is computed only for such candidate pairs.
    """
    queries = queries.withColumn("wanted_id", F.xxhash64("name", "release_year"))
    films = films.withColumn("film_id", F.xxhash64("film_name", "start_year"))
    probes = queries.withColumn(
        "start_year", F.expr("explode(sequence(release_year - 1, release_year + 1))")
    ).withColumn(
        "size", F.expr("explode(sequence(greatest(len(name) - 1, 1), len(name) + 1))")
    )
    targets = films.selectExpr(
        "film_id", "film_name AS name", "start_year", "len(film_name) AS size"
    )
    candidate_pairs = (
        _build_blocking_keys(probes, "wanted_id")
        .join(_build_blocking_keys(targets, "film_id"), "key")
        .select("wanted_id", "film_id")
        .distinct()
    )
    return (
        candidate_pairs.join(queries, "wanted_id")
        .join(films, "film_id")
        .filter("start_year BETWEEN release_year - 1 AND release_year + 1")
        .withColumn("edits", F.levenshtein("name", "film_name", threshold=1))
        .filter("edits >= 0")
        .withColumn("year_gap", F.expr("int(abs(start_year - release_year))"))
    )


def _build_blocking_keys(names: DataFrame, id_col: str) -> DataFrame:
    """Hash the prefix and suffix around each segment of a film name of ``size`` characters."""
    num_segments = f"least(size, {MAX_NAME_SEGMENTS})"
    prefix = f"left(name, int(piece * size div {num_segments}))"
    suffix = f"right(name, int(size - (piece + 1) * size div {num_segments}))"
    return names.selectExpr(
        "*", f"explode(sequence(0L, {num_segments} - 1L)) AS piece"
    ).selectExpr(
        id_col, f"xxhash64(start_year, size, piece, {prefix}, {suffix}) AS key"
    )
