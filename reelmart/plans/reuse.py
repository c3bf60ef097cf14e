"""Fingerprint-based caching to skip steps within a stage when their inputs are unchanged."""

from collections.abc import Callable, Sequence
from typing import Protocol

from reelmart.sources.raw import RawInputs
from reelmart.sources.reports import ReportLog


class Fingerprinted(Protocol):
    """A table that provides a fingerprint for change detection without running a Spark job."""

    def fingerprint(self) -> str: ...


class StepRunner:
    """Runs steps and records their inputs and outputs. With ``reuse``, skips unchanged steps."""

    def __init__(self, raw: RawInputs, reports: ReportLog, reuse: bool):
        self.raw = raw
        self.reports = reports
        self.reuse = reuse

    def run(
        self,
        name: str,
        step_fn: Callable[[], dict | None],
        tables: Sequence[Fingerprinted],
        inputs: Sequence[str] = (),
    ) -> dict:
        """Return the metrics from running ``step_fn``, or from its last run if it is skipped.

        ``tables`` must list every table it reads or writes, and ``inputs`` the raw inputs it reads.
        """
        input_fingerprints = [self._described(source) for source in inputs]

        def compute_fingerprint() -> dict:
            return {
                "inputs": input_fingerprints,
                "tables": [table.fingerprint() for table in tables],
            }

        last_run = self.reports.latest(name) if self.reuse else None
        if last_run and last_run["basis"] == compute_fingerprint():
            return last_run["figures"]
        metrics = step_fn() or {}
        self.reports.add(name, {"basis": compute_fingerprint(), "figures": metrics})
        return metrics

    def _described(self, source: str) -> dict:
        location = self.raw.place(source)
        fingerprint = location.fingerprint() if location.exists() else None
        return {"files": fingerprint, "condition": self.raw.conditions.get(source)}
