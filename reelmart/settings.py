"""Configuration for a warehouse build."""

from dataclasses import dataclass

# Bounds of the user rating scale, in stars.
MIN_RATING = 0.5
MAX_RATING = 5.0

# Cutoff used when the release year filter is enabled without an explicit year.
DEFAULT_MIN_RELEASE_YEAR = 2000


@dataclass(frozen=True)
class PruneRules:
    """Thresholds for retaining a movie. ``min_release_year=None`` disables the year filter."""

    min_total_ratings: int = 20
    min_active_months: int = 2
    min_release_year: int | None = None

    def __post_init__(self) -> None:
        if self.min_total_ratings < 0 or self.min_active_months < 0:
            raise ValueError("activity thresholds cannot be negative")


@dataclass(frozen=True)
class BuildSettings:
    """Settings for the five build stages.

    ``force_refresh`` lets newly fetched details overwrite cached ones. ``single_file_exports``
    writes each export in a single task, so use it only if the warehouse fits on one machine.
    ``staging_csv`` also exports the staging tables. A ``load`` number makes the build incremental:
    events are added to earlier loads exactly once instead of being treated as the full history.
    """

    pruning: PruneRules = PruneRules()
    force_refresh: bool = False
    single_file_exports: bool = False
    staging_csv: bool = False
    load: int | None = None
