"""Models outperform their baselines on held-out data, without target leakage."""

import json
import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelmart.models import (
    forecast,
    genres,
    offsets,
    queries,
    revenue,
    segments,
    suspicion,
    themes,
)
from reelmart.operators.catalog import get_primary_genres
from reelmart.operators.events import clean_tags, current_ratings
from reelmart.plans.views import Views
from reelmart.sources.raw import RawInputs
from tests.support import assert_same_table, make_df, collect_rows, run_reference_sql

USER_MOVIE_KEY = ["user_id", "movie_id"]


def rms(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def split_ratings(inputs: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    latest_ratings = run_reference_sql("current_ratings", inputs).sort_values(
        ["event_sec", "movie_id"]
    )
    eligible_ratings = latest_ratings[
        latest_ratings.groupby("user_id").rating.transform("size") >= 5
    ]
    held_out = eligible_ratings.groupby("user_id").tail(1)
    return latest_ratings.drop(held_out.index), held_out


def test_debiased_scores_match_least_squares_solution(spark, awkward_inputs):
    latest_ratings = run_reference_sql("current_ratings", awkward_inputs)
    movie_dummies = pd.get_dummies(latest_ratings.movie_id)
    design = np.hstack([movie_dummies, pd.get_dummies(latest_ratings.user_id)]).astype(
        float
    )
    mean = latest_ratings.rating.mean()
    normal_matrix = design.T @ design + 10 * np.eye(design.shape[1])
    movie_biases = np.linalg.solve(
        normal_matrix, design.T @ (latest_ratings.rating - mean)
    )[: movie_dummies.shape[1]]

    scores = (
        queries.debiased_movie_scores(spark, awkward_inputs)
        .toPandas()
        .sort_values("movie_id")
    )
    assert list(scores.raters) == list(movie_dummies.sum())
    np.testing.assert_allclose(
        scores.mean_rating, latest_ratings.groupby("movie_id").rating.mean()
    )
    np.testing.assert_allclose(scores.adjusted_rating, mean + movie_biases, atol=4e-4)


def test_forecasts_use_only_data_before_cutoff(spark, awkward_inputs):
    views = Views(spark, awkward_inputs)

    def run_forecast(fact):
        result, _ = forecast.forecast_ratings(
            fact, views.raw["movies"], date(2023, 10, 1)
        )
        assert result.where("NOT forecast_ratings BETWEEN 0 AND 1e12").isEmpty()
        return result.drop("actual_ratings")

    assert_same_table(
        run_forecast(views.fact), run_forecast(views.fact.where("month_key < 202310"))
    )


def test_genre_prediction_has_no_target_leakage(spark, awkward_inputs):
    raw = RawInputs(spark, awkward_inputs)

    def predict_with_label(label):
        relabelled = F.expr(f"if(movie_id = 5, '{label}', primary_genre)")
        labels = get_primary_genres(raw["movies"]).withColumn(
            "primary_genre", relabelled
        )
        result, _ = genres.infer_genres(clean_tags(raw["movie_tags"]), labels)
        return result.where("movie_id = 5").drop("primary_genre").toArrow()

    unlabelled = predict_with_label("Unknown")
    assert unlabelled.num_rows == 1
    for label in ("Drama", "One of a kind"):
        assert_same_table(predict_with_label(label), unlabelled)


def test_revenue_estimate_has_no_target_leakage(spark):
    def predict_revenues(*revenues):
        payloads = [
            json.dumps({"budget": "100", "revenue": r, "vote_count": "?"})
            for r in revenues
        ]
        result, _ = revenue.estimate_revenues(
            make_df(spark, "detail_documents", enumerate(payloads))
        )
        return [
            value for _, value in collect_rows(result, "tmdb_id", "predicted_revenue")
        ]

    assert predict_revenues(1, 200, 300, 400)[0] == pytest.approx(
        predict_revenues(2**60, 200, 300, 400)[0]
    )
    labelled_estimate, unlabelled_estimate = predict_revenues(500, 0)
    assert labelled_estimate is None and unlabelled_estimate > 100


def test_segments_separate_users_by_rare_genres(spark):
    common_rows = [
        (user, 10, f"common{n}", 0.001) for user in range(20) for n in range(300)
    ]
    rare_rows = [(user, 10, f"rare{user % 2}", 0.7) for user in range(20)]
    schema = "user_id bigint, movies bigint, primary_genre string, share double"
    users, _ = segments.segment_users(
        make_df(spark, schema, common_rows + rare_rows), segments=2
    )
    assignments = collect_rows(users, "user_id", "segment", "distance")
    assert len({(user % 2, segment) for user, segment, _ in assignments}) == 2
    assert max(distance for *_, distance in assignments) < 1e-6


def test_themes_stay_distinct_with_large_vocabulary(spark):
    # Each of the 40,000 tags is applied to two movies whose IDs are both odd or both even.
    rows = [
        (1, (n + step) % 8, f"tag{n}", 1, 1) for n in range(40_000) for step in (0, 2)
    ]
    result = themes.extract_movie_themes(
        make_df(spark, "movie_tags", rows), themes=2, tolerance=1e-3
    )
    top_themes = collect_rows(result.where("place = 1"), "movie_id", "theme", "weight")
    assert len({(movie % 2, theme) for movie, theme, _ in top_themes}) == 2
    assert (
        top_themes[0][1] != top_themes[1][1]
        and min(weight for *_, weight in top_themes) > 0.99
    )


def test_themes_recover_disjoint_vocabularies(spark):
    rng = random.Random(4)
    rows = [
        (user, movie, f"{'abc'[movie % 3]}{rng.randrange(8)}", 1, 1)
        for movie in range(150)
        for user in range(12)
    ]
    edge_case_rows = [
        (1, 900, "one of a kind", 1, 1),
        (1, 901, " ", 1, 1),
        (1, 902, None, 1, 1),
    ]
    tags = clean_tags(make_df(spark, "movie_tags", rows + edge_case_rows))
    result = themes.extract_movie_themes(tags, themes=5).toPandas()
    np.testing.assert_allclose(result.groupby("movie_id").weight.sum(), 1)
    top_labels = result[result.place == 1].set_index("movie_id").theme_label
    assert (
        set(top_labels.index) == {*range(150), 900} and top_labels.pop(900) is not None
    )
    assert (
        np.mean([label[0] == "abc"[movie % 3] for movie, label in top_labels.items()])
        >= 0.95
    )


def test_unsupervised_themes_align_with_genres(spark, sample_inputs):
    top_themes = queries.tag_themes(spark, sample_inputs).where("place = 1").toPandas()
    labelled_movies = run_reference_sql("described_movies", sample_inputs).query(
        "primary_genre != 'Unknown'"
    )
    joined_df = top_themes.merge(labelled_movies)
    counts = pd.crosstab(joined_df.theme, joined_df.primary_genre).values
    assert counts.max(axis=1).sum() >= 0.5 * counts.sum()


def test_detects_injected_bots_with_few_false_positives(spark, sample_inputs):
    # Synthetic bots: one submits a burst of top ratings, one rates randomly but implausibly fast,
    # and one slowly submits minimum ratings while adding the same tag to each movie.
    raw = RawInputs(spark, sample_inputs)
    rng = random.Random(5)
    movies = list(
        enumerate(
            run_reference_sql("kept_movie_keys", sample_inputs).movie_key.sort_values()[
                :40
            ]
        )
    )
    bot_ratings = [(-1, movie, 5.0, 10**9 + n, 0) for n, movie in movies]
    bot_ratings += [
        (-2, movie, rng.choice([2.0, 3.0, 4.0]), 10**9 + 2 * n, 0)
        for n, movie in movies
    ]
    bot_ratings += [(-3, movie, 0.5, 10**9 + 9_000 * n, 0) for n, movie in movies]
    spam_tags = [
        (-3, movie, "Visit my page", 10**9 + 9_000 * n, 0) for n, movie in movies
    ]
    redelivered = [(-4, 1, 5.0, 10**9, n) for n in range(500)]
    ratings = raw["movie_ratings"].union(
        make_df(spark, "movie_ratings", bot_ratings + redelivered)
    )
    tags = raw["movie_tags"].union(make_df(spark, "movie_tags", spam_tags))

    accounts = suspicion.score_accounts(ratings, tags)
    scores = accounts.toPandas()
    suspects = set(scores[scores.suspicious].user_id)
    assert scores.user_id.is_unique and scores.suspicion.between(0, 1).all()
    assert {user for user in suspects if user < 0} == {-1, -2, -3}
    assert len(suspects) <= 0.002 * len(scores)

    latest_ratings = current_ratings(ratings)
    expected = (
        latest_ratings.toPandas()
        .query("user_id not in @suspects")
        .groupby("movie_id")
        .rating.mean()
    )
    trusted_scores = (
        suspicion.compute_trusted_scores(latest_ratings, accounts)
        .toPandas()
        .set_index("movie_id")
    )
    np.testing.assert_allclose(trusted_scores.trusted_rating[expected.index], expected)
