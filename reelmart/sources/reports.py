"""Job metrics, stored as small, sequentially numbered JSON files alongside the output tables."""

import json
import logging

from pyspark.sql import SparkSession

from reelmart.sources.folders import Place

logger = logging.getLogger("reelmart")


class ReportLog:
    """An append-only log in ``<output_dir>/reports``."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.place = Place(spark, output_dir) / "reports"

    def add(self, name: str, report: dict) -> None:
        """Store and log a report."""
        report_json = json.dumps(report, indent=2)
        (self.place / f"{self.place.entry_count() + 1:08d}-{name}.json").create(
            report_json
        )
        logger.info("%s: %s", name, report_json)

    def latest(self, name: str) -> dict | None:
        """Return the latest report with this name, or ``None`` if missing or partially written."""
        files = [
            file
            for file in self.place.names()
            if file.partition("-")[2] == f"{name}.json"
        ]
        try:
            return json.loads((self.place / files[-1]).read_text()) if files else None
        except json.JSONDecodeError:
            return None
