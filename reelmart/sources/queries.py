"""Entry points for ingestion jobs that read from a raw input directory."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.sources.rating_drops import ingest_drops
from reelmart.sources.raw import RawInputs
from reelmart.sources.scratch import new_scratch_path


def ingest_rating_drops(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load rating file drops into typed and quarantine tables; return all validation results."""
    drops_df = RawInputs(spark, data_dir)["rating_drops"]
    return ingest_drops(drops_df, output_dir or new_scratch_path(spark, "drops"))
