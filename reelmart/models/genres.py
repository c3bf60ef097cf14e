"""Naive Bayes classifier that predicts a movie's primary genre from its tags.

The model is stored as two count tables, so vocabulary size is not limited by a single machine's
memory. This also makes leave-one-out prediction cheap: each movie's own counts are subtracted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.text import UNKNOWN_GENRE
from reelmart.scaling.joins import join_lookup
from reelmart.sources.scratch import ScratchTable, materialize

# Smoothing weight of a tag's per-genre frequency relative to its overall frequency.
GENRE_WEIGHT = 3


def infer_genres(tags: DataFrame, genres: DataFrame) -> tuple[DataFrame, dict]:
    """Predict the most likely genre and its probability for each tagged catalog movie.

    Also returns the accuracy on labelled movies and the majority-class baseline accuracy.
    """
    labelled = genres.selectExpr(
        "*", f"nullif(primary_genre, '{UNKNOWN_GENRE}') AS label"
    )
    movie_tags = tags.select("movie_id", "tag").distinct()
    tagged = materialize(join_lookup(movie_tags, labelled, "movie_id"))
    movies = tagged.drop("tag").distinct()
    label_counts = ScratchTable(
        movies.groupBy(F.expr("label AS genre")).agg(
            F.expr("count(*) AS genre_movies")
        ),
        movies="nvl(sum(genre_movies), 0)",
        labelled="nvl(sum(if(genre IS NULL, 0, genre_movies)), 0)",
    )
    genre_counts = label_counts.rows.dropna()
    top_genres = genre_counts.orderBy(F.desc("genre_movies"), "genre").take(2)

    own_count = "int(genre <=> label)"
    lift = f"try_divide(both_movies - {own_count}, others) / (tag_movies / {label_counts.figures['movies']})"
    scores = (
        join_lookup(
            _build_tag_genre_evidence(tagged, [row.genre for row in top_genres]),
            genre_counts,
            "genre",
        )
        .withColumn("others", F.expr(f"genre_movies - {own_count}"))
        .filter("others > 0")
        .groupBy("movie_id", "label", "genre", "others")
        .agg(
            F.expr(f"ln(others) + nvl(sum(log1p({GENRE_WEIGHT} * {lift})), 0) AS score")
        )
        .selectExpr("*", "max(score) OVER (PARTITION BY movie_id) AS best")
    )
    # Genres without evidence have no row; their unnormalized probability is their movie count.
    unscored_mass = (
        f"{label_counts.figures['labelled']} - int(label IS NOT NULL) - sum(others)"
    )
    predicted_genres = scores.groupBy("movie_id", "label", "best").agg(
        F.expr("min(if(score = best, genre, NULL)) AS predicted_genre"),
        F.expr(
            f"1 / (sum(exp(score - best)) + ({unscored_mass}) * exp(-best)) AS confidence"
        ),
    )
    is_labelled = f"primary_genre != '{UNKNOWN_GENRE}'"
    predictions = ScratchTable(
        movies.join(predicted_genres, "movie_id", "left").selectExpr(
            "movie_id",
            "primary_genre",
            "predicted_genre",
            "nvl(confidence, 0d) AS confidence",
        ),
        accuracy=f"avg(if({is_labelled}, int(predicted_genre <=> primary_genre), NULL))",
    )
    baseline = (
        top_genres[0].genre_movies / label_counts.figures["labelled"]
        if top_genres
        else None
    )
    return predictions.rows, {**predictions.figures, "baseline_accuracy": baseline}


def _build_tag_genre_evidence(tagged: DataFrame, top_genres: list[str]) -> DataFrame:
    """Return one row per movie, tag and genre in which that tag occurs.

    Each movie also gets a placeholder row for each of the most frequent genres, since one of them
    is predicted when the tags are uninformative.
    """
    tag_genre_counts = tagged.groupBy("tag", F.expr("label AS genre")).agg(
        F.expr("count(*) AS both_movies")
    )
    tag_counts = tagged.groupBy("tag").agg(F.expr("count(*) AS tag_movies"))
    counts = tag_genre_counts.dropna().join(tag_counts, "tag")
    fallback = F.explode(F.lit(top_genres).cast("array<string>")).alias("genre")
    defaults = tagged.select("movie_id", "label").distinct().select("*", fallback)
    return join_lookup(tagged, counts, "tag").unionByName(
        defaults, allowMissingColumns=True
    )
