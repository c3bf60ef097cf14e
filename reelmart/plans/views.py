"""Warehouse tables as lazy views over the raw inputs, for querying without running a build."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from reelmart.operators import activity, catalog, conform, details, pruning, titles
from reelmart.operators.events import union_events
from reelmart.scaling.joins import join_lookup
from reelmart.scaling.spreading import repartition_by_key
from reelmart.schemas import DIM_MOVIE, FACT_MOVIE_MONTH, Star
from reelmart.settings import PruneRules
from reelmart.sources.raw import RawInputs
from reelmart.sources.scratch import materialize
from reelmart.sources.title_dumps import DUMP_NAMES

# Columns of the published movie dimension, grouped by the lookup they depend on.
_BASICS_COLUMNS = {
    "release_year",
    "imdb_tconst",
    "title_type",
    "is_adult",
    "runtime_minutes",
    "imdb_start_year",
    "imdb_genres",
    "effective_genres",
}
_SCORE_COLUMNS = {"imdb_avg_rating", "imdb_num_votes"}
_DETAIL_COLUMNS = {
    "release_year",
    *(name for name in DIM_MOVIE if name.startswith("tmdb_")),
}


class Views:
    """Lazy views of the warehouse tables. Only document and hot-key lookups run eagerly."""

    def __init__(
        self, spark: SparkSession, data_dir: str, rules: PruneRules = PruneRules()
    ):
        self.raw = RawInputs(spark, data_dir)
        self.rules = rules

    @cached_property
    def events(self) -> DataFrame:
        """The union of all rating and tag events."""
        return union_events(self.raw["movie_ratings"], self.raw["movie_tags"])

    @cached_property
    def fact(self) -> DataFrame:
        """The monthly fact table before pruning."""
        return activity.build_monthly_fact(self.events)

    @cached_property
    def fact_by_movie(self) -> DataFrame:
        """The fact table (movie-month grain), partitioned by movie for aggregations and windows."""
        return activity.build_fact_from_totals(
            activity.aggregate_monthly_totals_by_movie(self.events)
        )

    @cached_property
    def stats(self) -> DataFrame:
        """Lifetime activity stats per movie."""
        return pruning.activity_stats(self.fact_by_movie, unique_months=True)

    @cached_property
    def flagged_fact(self) -> DataFrame:
        """The monthly fact table with the ``in_catalog`` and ``kept`` flags."""
        if self.rules.min_release_year is None:
            movies = self.raw["movies"].selectExpr("movie_id AS movie_key")
        else:
            movies = titles.with_basics(self.base_movies, self.raw["title_basics"])
        return pruning.with_pruning_flags(self.fact_by_movie, movies, self.rules)

    @cached_property
    def kept_fact(self) -> DataFrame:
        """The monthly fact table after pruning."""
        return self.flagged_fact.filter("kept").select(*FACT_MOVIE_MONTH)

    @cached_property
    def base_movies(self) -> DataFrame:
        """The movie dimension before any enrichment."""
        return catalog.build_base_dimension(self.raw["movies"], self.raw["movie_links"])

    @cached_property
    def titled_movies(self) -> DataFrame:
        """The movie dimension enriched from the title dumps."""
        return titles.enrich_movies(
            self.base_movies, *[self.raw[dump] for dump in DUMP_NAMES]
        )

    @cached_property
    def star(self) -> Star:
        """The base star schema, before enrichment and pruning."""
        return Star(
            self.base_movies, activity.build_month_dimension(self.fact), self.fact
        )

    def documents(self, dim_movie: DataFrame) -> DataFrame:
        """Return the cached document or earliest usable response for each linked TMDB ID.

        The linked IDs are materialized, and payloads for other IDs are never parsed.
        """
        linked_ids = details.get_linked_movies(dim_movie).selectExpr(
            "tmdbId AS tmdb_id"
        )
        required_ids = materialize(linked_ids.distinct())
        cached_documents, responses = (
            join_lookup(self.raw[name], required_ids, "tmdb_id", "semi")
            for name in ("detail_documents", "detail_responses")
        )
        return details.merge_documents(
            details.readable_documents(cached_documents), responses
        )

    def with_activity(self, dim_movie: DataFrame) -> DataFrame:
        """Join lifetime stats to a movie dimension, reusing the aggregation's small partitions."""
        partitioned_movies = repartition_by_key(
            dim_movie, "movie_key", sized_by=self.events
        )
        return pruning.with_activity(partitioned_movies, self.stats, both_spread=True)

    def kept(self, dim_movie: DataFrame) -> DataFrame:
        """Return the movie dimension rows retained by pruning."""
        stats = pruning.compute_threshold_stats(self.events, self.rules)
        return pruning.prune_movies(dim_movie, stats, self.rules)

    def detailed(self, dim_movie: DataFrame) -> DataFrame:
        """Enrich a movie dimension from the TMDB detail documents."""
        dim_movie = materialize(dim_movie)
        return details.with_details(
            dim_movie, details.flatten(self.documents(dim_movie))
        )

    def attributes(self, *columns: str) -> DataFrame:
        """Return ``movie_key`` and the given published columns for the full, unpruned catalog.

        Spark cannot eliminate an unused outer join, so only the required lookups are joined.
        """
        raw = self.raw
        movies = conform.deduplicate_movies(self.base_movies)
        if _BASICS_COLUMNS.intersection(columns):
            movies = titles.with_effective_genres(
                titles.with_basics(movies, raw["title_basics"])
            )
        if _SCORE_COLUMNS.intersection(columns):
            movies = titles.with_scores(movies, raw["title_ratings"])
        if "director_name" in columns:
            movies = titles.with_directors(
                movies, raw["title_crew"], raw["name_basics"]
            )
        if _DETAIL_COLUMNS.intersection(columns):
            movies = self.detailed(movies)
        schema = {name: DIM_MOVIE[name] for name in ("movie_key", *columns)}
        return conform.conform_columns(movies, schema, ["movie_key"])
