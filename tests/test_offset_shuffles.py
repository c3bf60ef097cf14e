"""Fitting bias offsets shuffles the ratings once, regardless of the number of iterations."""

from reelmart.models import offsets
from reelmart.scaling import joins
from tests.shuffles import capture_shuffled_rows


def test_iterations_do_not_reshuffle_ratings_when_users_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 100)
    ratings = spark.range(30_000).selectExpr(
        "id % 6000 AS user_id",
        "id div 6000 AS movie_id",
        "1d + pmod(hash(id), 4) AS rating",
    )
    with capture_shuffled_rows(spark) as shuffle_row_counts:
        assert offsets.compute_debiased_scores(ratings).count() == 5
    assert sum(shuffle_row_counts) < 2 * 30_000
