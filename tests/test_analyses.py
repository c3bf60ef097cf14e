"""Test analytics against hand-computed results, covering ties, inactive months and a null genre."""

import pytest

from reelmart.analytics import queries
from tests.support import to_epoch, collect_rows, write_inputs

JAN, FEB, APR, NEXT_JAN = map(
    to_epoch, ("2000-01-01", "2000-02-01", "2000-04-01", "2001-01-01")
)
# (first user ID, movie ID, rating, timestamp); each entry expands to ten consecutive users.
RATINGS = [
    (0, 1, 4.0, JAN),
    (0, 1, 2.0, NEXT_JAN),
    (10, 2, 3.0, JAN),
    (10, 2, None, FEB),
    (0, 3, 5.0, JAN),
    (20, 3, 1.0, APR),
]
TAGS = [
    (0, 3, "B ", JAN),
    (0, 3, "b", JAN + 5),
    (1, 3, "a", JAN),
    (30, 3, None, JAN + 9),
]


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("by hand"),
        movies=[(1, "One", "Drama"), (2, "", "|War"), (3, "Three", "Drama")],
        movie_ratings=[
            (first_user_id + n, *rest, 0)
            for first_user_id, *rest in RATINGS
            for n in range(10)
        ],
        movie_tags=[(*tag, 0) for tag in TAGS],
    )


def test_top_movies_breaks_ties_by_tag_count_and_resets_previous_rank_after_gap(
    spark, inputs
):
    assert collect_rows(queries.top_movies_per_month(spark, inputs)) == [
        (200001, 1, 3, "Three", 10, 5.0, 4, None, 1),
        (200001, 2, 1, "One", 10, 4.0, 0, None, 1),
        (200001, 3, 2, None, 10, 3.0, 0, None, 1),
        (200002, 1, 2, None, 10, None, 0, 3, 2),
        (200004, 1, 3, "Three", 10, 1.0, 0, None, 2),
        (200101, 1, 1, "One", 10, 2.0, 0, None, 2),
    ]


def test_null_genre_forms_its_own_group(spark, inputs):
    assert collect_rows(queries.genre_month_trends(spark, inputs)) == [
        ("Drama", 200001, 2, 20, 4, 4.5, 2 / 3, 0),
        ("Drama", 200004, 1, 10, 0, 1.0, 1.0, 0),
        ("Drama", 200101, 1, 10, 0, 2.0, 1.0, 20),
        (None, 200001, 1, 10, 0, 3.0, 1 / 3, 0),
        (None, 200002, 1, 10, 0, None, 1.0, 0),
    ]


def test_momentum_fills_inactive_months(spark, inputs):
    rows = collect_rows(queries.movie_momentum(spark, inputs))
    assert rows[11:13] == [
        (1, 200012, 0, 0, 10, 4.0, 10),
        (1, 200101, 10, 10, 10, 2.0, 20),
    ]
    assert rows[15:] == [
        (3, 200001, 10, None, 10, 5.0, 10),
        (3, 200002, 0, -10, 10, 5.0, 10),
        (3, 200003, 0, 0, 10, 5.0, 10),
        (3, 200004, 10, 10, 20, 3.0, 20),
    ]


def test_cohort_retention_omits_inactive_months(spark, inputs):
    assert collect_rows(queries.cohort_retention(spark, inputs)) == [
        (200001, 0, 21, 21, 1.0),
        (200001, 1, 10, 21, 10 / 21),
        (200001, 12, 10, 21, 10 / 21),
        (200004, 0, 10, 10, 1.0),
    ]


def test_top_tags_breaks_ties_alphabetically(spark, inputs):
    expected = [(3, 1, "a", 1, JAN, 0.5), (3, 2, "b", 1, JAN, 0.5)]
    assert collect_rows(queries.top_tags_per_movie(spark, inputs)) == expected


def test_rating_at_tag_time_includes_ratings_with_same_timestamp(spark, inputs):
    user_ratings = [(5.0, JAN)] * 3 + [(None, None)]
    expected = [(*tag, *rating, 10, 5.0) for tag, rating in zip(TAGS, user_ratings)]
    assert collect_rows(queries.rating_at_tag_time(spark, inputs)) == expected


def test_latest_ratings_breaks_timestamp_ties_by_highest_rating(spark, tmp_path):
    ratings = [
        (1, 7, 4.0, 20, 1),
        (1, 7, 3.0, 20, 2),
        (1, 7, 3.0, 20, 3),
        (1, 7, 5.0, 10, 4),
    ]
    inputs = write_inputs(tmp_path, movie_ratings=[*ratings, (1, 7, 9.0, 30, 5)])
    assert collect_rows(queries.latest_ratings(spark, inputs)) == [
        (1, 7, 4.0, 20, 3.0, 10, 3)
    ]
