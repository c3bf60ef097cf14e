"""Compare graph algorithms with brute-force results on inputs that break naive approaches."""

import random
import re

import numpy as np
import pandas as pd
import pytest

from reelmart.networks import identity, queries
from tests.support import collect_rows


def make_ratings_with_bots(num_bots: int) -> list[tuple]:
    """Generate ratings for typical users, two heavy users, and bots that rate most movies."""
    rng = random.Random(num_bots)
    histories = [[0, *rng.sample(range(60), rng.randint(1, 5))] for _ in range(250)]
    histories += [rng.sample(range(400), 40) for _ in range(2)]
    histories += [rng.sample(range(400), 330) for _ in range(num_bots)]
    histories += [[1_000, 1_001, rng.randrange(60)] for _ in range(25)]
    return [
        (user, movie, rng.choice([1.0, 2.5, 4.0, 5.0]) if movie > 20 else 4.5, 1, 1)
        for user, movies in enumerate(histories)
        for movie in movies
    ]


def test_connected_components_handles_long_chains(spark):
    edges = spark.range(3_000).where("id != 1999").selectExpr("id", "id + 1")
    components = identity.connected_components(edges).groupBy("leader").count()
    assert collect_rows(components, "count") == [(1_001,), (2_000,)]


def reference_ranks(ratings: pd.DataFrame) -> pd.DataFrame:
    first_ratings = ratings.sort_values(["event_sec", "movie_id"]).drop_duplicates(
        ["user_id", "movie_id"]
    )
    movies = sorted(set(first_ratings.movie_id))
    weights = np.zeros((len(movies), len(movies)))
    for _, path in first_ratings.groupby("user_id").movie_id:
        indices = np.searchsorted(movies, path)
        np.add.at(weights, (indices[:-1], indices[1:]), 1)
    transition_matrix = weights / np.maximum(weights.sum(axis=1, keepdims=True), 1)
    scores = np.linalg.solve(
        np.eye(len(movies)) - 0.85 * transition_matrix.T, np.ones(len(movies))
    )
    weighted_degrees = {
        "in_weight": weights.sum(axis=0),
        "out_weight": weights.sum(axis=1),
    }
    return pd.DataFrame(
        {**weighted_degrees, "score": scores / scores.sum()}, index=movies
    )
