"""Export lines are ranked without an additional sort."""

from reelmart.sources.exports import CsvExport
from tests.support import get_physical_plan, collect_rows, settings


def test_ranks_lines_across_file_splits_without_sorting(spark, tmp_path):
    export = CsvExport(spark, f"{tmp_path}/final", "fact_movie_month")
    small_splits_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "2k",
        "spark.sql.files.openCostInBytes": "0",
    }
    with settings(spark, small_splits_conf):
        export.replace(
            spark.range(1, 3_001).selectExpr("id AS movie_key", "id div 7 AS month_key")
        )
        ranked_df = export.read_ranked()
        assert "Window" not in get_physical_plan(ranked_df)
        assert collect_rows(ranked_df, "line_rank", "movie_key") == [
            (n, n) for n in range(1, 3_001)
        ]
