"""Frequent itemset mining for pairs and triples of movies liked by the same users."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.networks.overlap import Tiles, with_movie
from reelmart.scaling.joins import join_lookup
from reelmart.sources.scratch import materialize

MIN_LIKED_RATING = 4.0


def find_frequent_itemsets(
    latest_ratings: DataFrame, min_users: int = 5, support_divisor: int = 10_000
) -> DataFrame:
    """Find frequent pairs and triples of liked movies, with their support and lift.

    An itemset needs at least ``min_users`` users and a support of at least ``1 / support_divisor``.
    The search is level-wise, as in Apriori: pairs are counted only among frequent movies, and
    triples only where both other movies form a frequent pair with the first.
    """
    likes = materialize(
        latest_ratings.filter(f"rating >= {MIN_LIKED_RATING}").selectExpr(
            "user_id", "movie_id", "0Y AS rating"
        )
    )
    num_users = likes.select("user_id").distinct().count()
    min_count = max(min_users, math.ceil(num_users / support_divisor))
    frequent_movies = materialize(
        likes.groupBy("movie_id")
        .agg(F.expr("count(*) AS fans"))
        .filter(f"fans >= {min_count}")
        .selectExpr("movie_id", f"fans / {num_users} AS support")
    )

    def with_support_and_lift(counts: DataFrame, *aliases: str) -> DataFrame:
        expected_support = " * ".join(f"{alias}.support" for alias in aliases)
        return with_movie(counts, frequent_movies, *aliases).selectExpr(
            *[f"movie_{alias}" for alias in aliases],
            "shared AS fans",
            f"shared / {num_users} AS support",
            f"shared / {num_users} / ({expected_support}) AS lift",
        )

    tiles = Tiles(
        join_lookup(likes, frequent_movies.select("movie_id"), "movie_id", "semi")
    )
    pairs = materialize(with_support_and_lift(tiles.overlaps(min_count), "a", "b"))
    extensions = tiles.holders(pairs).selectExpr(
        "movie_a AS first_movie", "user_id", "movie_b AS movie_id", "0Y AS rating"
    )
    triples = Tiles(extensions, scope=["first_movie"]).overlaps(min_count)
    triples = triples.toDF("movie_a", "movie_b", "movie_c", "shared", "gap")
    return with_support_and_lift(triples, "a", "b", "c").unionByName(
        pairs, allowMissingColumns=True
    )
