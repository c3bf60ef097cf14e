"""Entry points that run each graph analysis on a directory of raw inputs."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.networks import directors, identity, liked_sets
from reelmart.operators.events import current_ratings
from reelmart.sources.raw import RawInputs


def frequent_movie_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs and triples of movies frequently liked together, with support and lift."""
    return liked_sets.find_frequent_itemsets(
        current_ratings(RawInputs(spark, data_dir)["movie_ratings"])
    )


def movie_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate catalog entries and count the ratings across each cluster."""
    raw = RawInputs(spark, data_dir)
    return identity.cluster_duplicate_movies(
        raw["movies"], raw["movie_links"], raw["movie_ratings"]
    )


def director_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each director's distance from the highest-degree node in the co-director graph."""
    raw = RawInputs(spark, data_dir)
    return directors.compute_degrees_of_separation(
        raw["title_crew"], raw["name_basics"]
    )
