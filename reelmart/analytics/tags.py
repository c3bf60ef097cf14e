"""Tag rankings by movie and genre, computed from cleaned tags."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.scaling.joins import join_lookup
from reelmart.scaling.ranking import top_per_group


def get_top_tags(tags: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each movie's top tags by distinct users, with their share of the movie's taggers."""
    tag_stats = tags.groupBy("movie_id", "tag").agg(
        F.expr("count(DISTINCT user_id) AS users"),
        F.expr("min(event_sec) AS first_sec"),
    )
    tagger_counts = tags.groupBy("movie_id").agg(
        F.expr("count(DISTINCT user_id) AS taggers")
    )
    top_tags = top_per_group(
        tag_stats, ["movie_id"], [F.desc("users"), "first_sec", "tag"], top_n
    )
    return top_tags.join(tagger_counts, "movie_id").selectExpr(
        "movie_id",
        "place",
        "tag",
        "users",
        "first_sec",
        "users / taggers AS user_share",
    )


def get_distinctive_tags(
    tags: DataFrame, genres: DataFrame, min_movies: int = 3, top_n: int = 20
) -> DataFrame:
    """Return each genre's top tags by lift, the ratio of in-genre to overall tag frequency."""
    movie_tags = join_lookup(
        tags.select("movie_id", "tag").distinct(), genres, "movie_id"
    )
    genre_tag_counts = movie_tags.groupBy("primary_genre", "tag").agg(
        F.expr("count(*) AS both_movies")
    )
    tag_counts = genre_tag_counts.groupBy("tag").agg(
        F.expr("sum(both_movies) AS tag_movies")
    )
    genre_counts = (
        genres.join(tags.select("movie_id").distinct(), "movie_id", "semi")
        .groupBy("primary_genre")
        .agg(F.expr("count(*) AS genre_movies"))
    )
    candidates = join_lookup(
        genre_tag_counts.filter(f"both_movies >= {min_movies:d}"), tag_counts, "tag"
    )
    # Within a genre, lift is proportional to this ratio. Decimal precision avoids false ties.
    ratio = F.expr(
        "cast(both_movies AS decimal(38, 25)) / cast(tag_movies AS decimal(13, 0))"
    )
    order_cols = [ratio.desc(), F.desc("both_movies"), "tag"]
    top_tags = top_per_group(candidates, ["primary_genre"], order_cols, top_n)
    return (
        join_lookup(top_tags, genre_counts, "primary_genre", null_safe=True)
        .withColumn("all_movies", genre_counts.agg(F.sum("genre_movies")).scalar())
        .selectExpr(
            "primary_genre",
            "place",
            "tag",
            "both_movies",
            "genre_movies",
            "tag_movies",
            "double(both_movies) * all_movies / (double(genre_movies) * tag_movies) AS lift",
        )
    )
