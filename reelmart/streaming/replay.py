"""Backfills that replay historical data through a streaming job."""

import uuid
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame

from reelmart.operators.events import filter_by_arrival_time
from reelmart.scaling.concurrent import run_concurrently
from reelmart.sources.folders import Place
from reelmart.sources.raw import RawInputs
from reelmart.sources.reports import ReportLog
from reelmart.streaming.job import StreamJob


def replay(job: StreamJob, raw_inputs: RawInputs, loads: int = 3) -> DataFrame:
    """Replay the job's inputs, unchanged and in arrival order, and return its result.

    Loads are roughly equal in size, and rows with the same arrival second share a load. The job
    stops after each load and restarts from its checkpoint. Live files can then be written to the
    same ``inbox`` directory.

    Load boundaries are persisted and each load is moved into the inbox atomically, so calling this
    again resumes an interrupted backfill.
    """
    output_dir = Place(job.spark, job.output_dir)
    report_log = ReportLog(job.spark, job.output_dir)
    input_dir = output_dir / "inbox"
    tables = {name: raw_inputs[name] for name in job.inputs}
    primary_df = tables[job.inputs[0]]
    arrival_col = "landed_sec" if "landed_sec" in primary_df.columns else "fetched_sec"
    if not (plan := report_log.latest("backfill")):
        if input_dir.exists():
            raise FileExistsError(
                f"{input_dir.path} has been filled before; a replay would double it"
            )
        boundaries = primary_df.approxQuantile(
            arrival_col, [n / loads for n in range(1, loads)], 0.02
        )
        report_log.add("backfill", plan := {"cuts": sorted(set(map(int, boundaries)))})

    def write_load(
        name: str, load_index: int, start: int | None, end: int | None
    ) -> None:
        if not (load_dir := input_dir / f"{name}/backfill-{load_index}").exists():
            staging_dir = output_dir / f"drafts/{uuid.uuid4().hex}"
            filter_by_arrival_time(tables[name], start, end, arrival_col).write.parquet(
                staging_dir.path
            )
            staging_dir.move_to(load_dir)

    for load_index, time_range in enumerate(pairwise([None, *plan["cuts"], None])):
        run_concurrently(
            job.spark,
            **{
                name: partial(write_load, name, load_index, *time_range)
                for name in tables
            },
        )
        job.catch_up(input_dir.path)
    return job.result()
