"""CSV working tables write data and collect metrics in a single pass. All data is synthetic."""

import pytest
from pyspark.sql import functions as F

from reelmart.plans.warehouse import CsvWarehouse
from reelmart.sources.stored import overwrite_table
from tests.shuffles import capture_scanned_rows
from tests.support import make_df, collect_rows

MOVIES_SCHEMA = "movie_key bigint, title string"
EDGE_CASE_ROWS = [
    (1, ' "Ä",\nB '),
    (2, "NA"),
    (2, "NA"),
    (3, None),
    (None, "C"),
    (None, None),
]


@pytest.fixture
def table(spark, tmp_path):
    return CsvWarehouse(spark, str(tmp_path)).working("titled", "dim_movie")


def test_write_uses_single_scan_and_no_shuffle(spark, table, tmp_path):
    movies_df = overwrite_table(
        make_df(spark, MOVIES_SCHEMA, EDGE_CASE_ROWS), f"{tmp_path}/source"
    )
    with capture_scanned_rows(spark) as counts:
        table.replace(movies_df, F.expr("count(title) AS titled"))
    assert counts == [len(EDGE_CASE_ROWS)]


@pytest.mark.parametrize(("rows", "titled"), [(EDGE_CASE_ROWS, 4), ([], 0)])
def test_round_trip_and_metrics_handle_nulls_duplicates_and_empty_input(
    spark, table, rows, titled
):
    metrics = table.replace(
        make_df(spark, MOVIES_SCHEMA, rows), F.expr("count(title) AS titled")
    )
    assert metrics == {"rows": len(rows), "titled": titled}
    assert collect_rows(table.read()) == rows
