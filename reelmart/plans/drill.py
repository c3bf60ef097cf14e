"""Fault injection to verify that an interrupted build can resume on a cluster's own storage."""

from reelmart.plans.build import Build, StageFailed
from reelmart.plans.warehouse import Warehouse
from reelmart.sources.raw import RawInputs
from reelmart.sources.stored import StoredTable


class _InjectedFailure(Exception):
    pass


class _FaultInjectingWarehouse(Warehouse):
    """Fails a build after it updates the cache but before it writes the enriched movies."""

    def working(self, state: str, table: str) -> StoredTable:
        if state == "detailed":
            raise _InjectedFailure("stopped for a restart drill")
        return super().working(state, table)


def stop_and_resume(raw: RawInputs, root: str) -> Build:
    """Inject a failure in the fourth stage, then resume the build from persisted state only."""
    try:
        Build(raw, _FaultInjectingWarehouse(raw.spark, root)).run()
    except StageFailed as error:
        if not isinstance(error.__cause__, _InjectedFailure):
            raise
    resumed_build = Build(raw, Warehouse(raw.spark, root))
    resumed_build.run(resume=True)
    return resumed_build
