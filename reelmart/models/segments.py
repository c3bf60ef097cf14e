"""Taste segments: users grouped by the mix of genres that they rate."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmart.functions.text import UNKNOWN_GENRE
from reelmart.scaling.concurrent import run_concurrently
from reelmart.scaling.joins import join_lookup
from reelmart.scaling.running import split_skewed_groups, with_running_columns
from reelmart.scaling.spreading import repartition_by_key
from reelmart.sources.scratch import ScratchTable, materialize

# K-means can settle in a poor arrangement, so the best of several random starts is kept.
NUM_INITIALIZATIONS = 3


def build_genre_profiles(
    ratings: DataFrame, genres: DataFrame, min_movies: int = 10
) -> DataFrame:
    """For each user with enough movies of known genre, each genre's ``share`` of those movies."""
    known = genres.filter(f"primary_genre != '{UNKNOWN_GENRE}'")
    rated = join_lookup(
        ratings.select("user_id", "movie_id"), materialize(known), "movie_id"
    )
    return (
        repartition_by_key(rated, "user_id")
        .distinct()
        .groupBy("user_id", "primary_genre")
        .count()
        .selectExpr("*", "sum(count) OVER (PARTITION BY user_id) AS movies")
        .filter(f"movies >= {min_movies:d}")
        .selectExpr("user_id", "movies", "primary_genre", "count / movies AS share")
    )


def segment_users(
    profiles: DataFrame, segments: int = 8
) -> tuple[DataFrame, DataFrame]:
    """Each user's segment and distance from its centre, and each segment's size and centre."""
    profiles = materialize(profiles)
    members = materialize(_cluster_profiles(profiles, segments))
    placed = repartition_by_key(profiles, "user_id", growth=2).join(members, "user_id")
    centres = materialize(
        placed.groupBy("segment", "primary_genre")
        .agg(F.expr("sum(share) AS shares"))
        .join(members.groupBy("segment").agg(F.expr("count(*) AS users")), "segment")
        .selectExpr("segment", "users", "primary_genre", "shares / users AS centre")
    )
    # The squared distance from an empty profile, corrected for the genres that the user has.
    measured = centres.selectExpr(
        "*", "sum(centre * centre) OVER (PARTITION BY segment) AS empty"
    )
    squared = "max(empty) + sum(share * (share - 2 * centre))"
    users = (
        join_lookup(placed, materialize(measured), ["segment", "primary_genre"])
        .groupBy("user_id", "movies", "segment")
        .agg(F.expr(f"sqrt(greatest({squared}, 0)) AS distance"))
    )
    return users, centres


def _cluster_profiles(profiles: DataFrame, segments: int) -> DataFrame:
    if profiles.isEmpty():
        return profiles.selectExpr("user_id", "0 AS segment")
    points = _vectorize_profiles(profiles)
    # The block solver fails when there are fewer different profiles than segments.
    kmeans = KMeans(k=segments, maxIter=50, tol=2e-3, solver="row")
    kmeans.setFeaturesCol("point").setPredictionCol("segment")
    starts = {
        f"start_{n}": partial(kmeans.copy().setSeed(n).fit, points)
        for n in range(NUM_INITIALIZATIONS)
    }
    models = run_concurrently(points.sparkSession, **starts).values()
    best = min(models, key=lambda model: model.summary.trainingCost)
    return best.transform(points).select("user_id", "segment")


def _vectorize_profiles(profiles: DataFrame) -> DataFrame:
    """Each user's profile as a sparse vector with an axis for every genre."""
    group, order = ["space"], ["primary_genre"]
    genres = split_skewed_groups(
        profiles.selectExpr("0 AS space", *order).distinct(), group, order
    )
    axes = ScratchTable(with_running_columns(genres, group, order, {"axis": F.lit(1)}))
    # SQL cannot make a sparse vector, but it can store the fields from which one is read.
    fields = f"0Y AS type, {axes.size} AS size, entries.axis AS indices, entries.share AS values"
    stored = ScratchTable(
        join_lookup(profiles, axes.rows, "primary_genre")
        .groupBy("user_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(int(axis - 1) AS axis, share))) AS entries"
            )
        )
        .selectExpr("user_id", f"struct({fields}) AS point")
    )
    schema = StructType().add("user_id", "long").add("point", VectorUDT())
    return profiles.sparkSession.read.schema(schema).parquet(stored.path)
