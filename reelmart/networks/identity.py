"""Entity resolution for catalog entries linked transitively by shared external ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.catalog import get_external_ids
from reelmart.scaling.joins import join_lookup
from reelmart.sources.scratch import ScratchTable, materialize


def cluster_duplicate_movies(
    movies: DataFrame, links: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return each catalog movie with its cluster's canonical (lowest) id, size and rating count."""
    catalog = movies.select("movie_id").distinct()
    external_ids = (
        get_external_ids(links)
        .join(catalog, "movie_id", "semi")
        .selectExpr(
            "movie_id", "posexplode(array(imdbId, tmdbId)) AS (kind, outside_id)"
        )
        .dropna()
    )
    # Link movies that share an external id to the lowest movie id, which takes only one edge each.
    join_keys = ["kind", "outside_id"]
    min_movie_ids = external_ids.groupBy(join_keys).agg(
        F.expr("min(movie_id) AS first_claimant")
    )
    edges = join_lookup(external_ids, min_movie_ids, join_keys).select(
        "movie_id", "first_claimant"
    )

    members = (
        catalog.join(
            connected_components(edges).toDF("movie_id", "cluster"), "movie_id", "left"
        )
        .join(ratings.groupBy("movie_id").count(), "movie_id", "left")
        .selectExpr(
            "movie_id", "nvl(cluster, movie_id) AS cluster", "nvl(count, 0) AS ratings"
        )
    )
    clusters = members.groupBy("cluster").agg(
        F.expr("min(movie_id) AS canonical_movie_id"),
        F.expr("count(*) AS cluster_movies"),
        F.expr("sum(ratings) AS cluster_ratings"),
    )
    return join_lookup(members, clusters, "cluster").drop("cluster", "ratings")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each linked ``node`` of a two-column edge list with its component id, ``leader``.

    Uses randomized contraction: each iteration merges every node into its lowest-hash neighbour.
    Reseeding the hash each time shrinks even a long chain by a constant factor, so the iteration
    count is logarithmic in component size rather than proportional to its diameter (Boegeholz,
    Brand and Todor, ICDE 2020).
    """
    remaining = ScratchTable(
        edges.toDF("node", "other").filter("node != other").distinct()
    )
    contractions: list[DataFrame] = []
    while remaining.size:
        hash_expr = f"xxhash64({len(contractions)}, {{}})".format
        candidates = remaining.rows.selectExpr(
            "explode(array(node, other)) AS member",
            f"if({hash_expr('node')} < {hash_expr('other')}, node, other) AS winner",
        )
        leaders = materialize(
            candidates.groupBy(F.expr("member AS node")).agg(
                F.expr(f"min_by(winner, {hash_expr('winner')}) AS leader")
            )
        )
        contractions.append(leaders)
        with_node_leader = join_lookup(remaining.rows, leaders, "node")
        with_both_leaders = join_lookup(
            with_node_leader, leaders.toDF("other", "other_leader"), "other"
        )
        contracted = with_both_leaders.filter("leader != other_leader").selectExpr(
            "least(leader, other_leader) AS node",
            "greatest(leader, other_leader) AS other",
        )
        previous = remaining
        remaining = ScratchTable(contracted.distinct())
        previous.discard()

    labels = remaining.rows.toDF("node", "leader")
    for leaders in reversed(contractions):
        labels = join_lookup(
            leaders, labels.toDF("leader", "root"), "leader", "left"
        ).selectExpr("node", "nvl(root, leader) AS leader")
    return materialize(labels)
