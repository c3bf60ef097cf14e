"""Run the build stages in sequence, individually, or by resuming an interrupted run."""

import uuid

from pyspark.sql import DataFrame

from reelmart.plans.reuse import StepRunner
from reelmart.plans.stages import STAGES, Stage
from reelmart.plans.warehouse import Warehouse
from reelmart.schemas import Star
from reelmart.settings import BuildSettings
from reelmart.sources.raw import RawInputs

STAGE_NAMES = [stage.name for stage in STAGES]


class StageFailed(RuntimeError):
    """Raised when a stage fails. ``stage`` holds its name, and the cause is chained."""

    def __init__(self, stage: str, reason: object):
        super().__init__(f"stage {stage} failed: {reason}")
        self.stage = stage


class Build:
    """A single warehouse build attempt.

    Each stage writes a record to the warehouse's report log on start and again on completion.
    Only the latest record is used, so an interrupted stage is never treated as complete.
    """

    def __init__(
        self,
        raw: RawInputs,
        warehouse: Warehouse,
        settings: BuildSettings = BuildSettings(),
    ):
        self.raw = raw
        self.warehouse = warehouse
        self.settings = settings
        self.records = {
            name: warehouse.reports.latest(name) or {} for name in STAGE_NAMES
        }
        self.attempt = 1 + max(
            record.get("attempt", 0) for record in self.records.values()
        )

    def run(self, resume: bool = False) -> dict[str, dict]:
        """Run all stages and return their reports.

        With ``resume``, a completed stage is skipped unless its raw files or settings have changed
        or an upstream stage has been rerun. A stage that does rerun still reuses unaffected steps.
        """
        for stage in STAGES:
            record = self.records[stage.name]
            if not (
                resume
                and record.get("finished")
                and record["basis"] == self._basis(stage)
            ):
                self.run_stage(stage.name, reuse=resume)
        return {name: record["report"] for name, record in self.records.items()}

    def run_stage(self, name: str, reuse: bool = False) -> dict:
        """Run one stage on the tables written by upstream stages and return its report.

        With ``reuse``, steps whose inputs have not changed reuse their stored results.
        """
        stage_index = STAGE_NAMES.index(name)
        for upstream in STAGE_NAMES[:stage_index]:
            if self.records[upstream].get("finished") is False:
                raise StageFailed(name, f"{upstream} broke off and must run first")
        stage = STAGES[stage_index]
        start_record = {
            "attempt": self.attempt,
            "run_id": uuid.uuid4().hex,
            "finished": False,
        }
        self._record(name, start_record)
        try:
            fingerprint = self._basis(stage)
            steps = StepRunner(self.raw, self.warehouse.reports, reuse)
            report = stage.run(self.raw, self.warehouse, self.settings, steps)
        except Exception as error:
            raise StageFailed(name, error) from error
        self._record(
            name,
            {**start_record, "finished": True, "basis": fingerprint, "report": report},
        )
        return report

    def table_sizes(self) -> DataFrame:
        """Return star table row counts after each completed stage, with its attempt number."""
        rows, row_counts = [], {}
        for stage_number, record in enumerate(self.records.values(), start=1):
            if not record.get("finished"):
                break
            row_counts |= record["report"]["rows"]
            rows += [
                (stage_number, table, row_counts[table], record["attempt"])
                for table in Star._fields
            ]
        schema = "stage int, table_name string, row_count bigint, attempt int"
        return self.raw.spark.createDataFrame(rows, schema)

    def _record(self, name: str, record: dict) -> None:
        self.warehouse.reports.add(name, record)
        self.records[name] = record

    def _basis(self, stage: Stage) -> dict:
        """Fingerprint a stage's dependencies: raw inputs, settings and upstream run IDs."""
        locations = [self.raw.place(name) for name in stage.inputs]
        upstream_stages = STAGE_NAMES[: STAGES.index(stage)]
        return {
            "inputs": [
                location.fingerprint() for location in locations if location.exists()
            ],
            "settings": [repr(getattr(self.settings, name)) for name in stage.settings],
            "earlier_runs": [
                self.records[name].get("run_id") for name in upstream_stages
            ],
        }
