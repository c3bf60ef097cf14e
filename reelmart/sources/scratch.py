"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelmart.scaling.concurrent import run_concurrently
from reelmart.sources.folders import Place

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="reelmart-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/reelmart-{label}-{uuid.uuid4().hex}"


class ScratchTable(Place):
    """An intermediate result, materialized once as Parquet in its own directory.

    Reading it back truncates lineage, tolerates executor loss, and gives Spark accurate size
    statistics for choosing join strategies. The row count (``size``) and named SQL aggregates
    (``figures``) are collected as observed metrics during the write.

    The directory is deleted by :meth:`discard`, or otherwise when the application exits.
    """

    def __init__(self, rows: DataFrame, **figures: str):
        super().__init__(
            rows.sparkSession, new_scratch_path(rows.sparkSession, "scratch")
        )
        observation = Observation()
        metrics = [F.expr(f"{agg_sql} AS {name}") for name, agg_sql in figures.items()]
        rows.observe(observation, F.expr("count(*) AS size"), *metrics).write.parquet(
            self.path
        )
        file_system, path = self._resolve()
        file_system.deleteOnExit(path)
        self.figures = observation.get
        self.size = self.figures["size"]
        self.rows = self.spark.read.schema(rows.schema).parquet(self.path)

    def discard(self) -> None:
        """Delete the scratch files. Call this once nothing depends on ``rows``."""
        file_system, path = self._resolve()
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read it back, so reuse does not recompute it."""
    return ScratchTable(rows).rows


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    writes = {
        f"table_{index}": partial(materialize, df) for index, df in enumerate(dfs)
    }
    return list(run_concurrently(dfs[0].sparkSession, **writes).values())
