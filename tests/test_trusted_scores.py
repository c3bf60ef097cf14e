"""Test that trusted movie scores and account scoring share one computation of current ratings."""

from reelmart.models import queries
from tests.support import get_physical_plan, capture_write_plans


def test_current_ratings_are_computed_once(spark, awkward_inputs):
    with capture_write_plans() as plans:
        plans.append(
            get_physical_plan(queries.trusted_movie_scores(spark, awkward_inputs))
        )
    assert "".join(plans).count("partial_max(struct(event_sec") == 1
