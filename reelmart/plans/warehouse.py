"""Storage layout of a persisted warehouse."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelmart.operators import audit, conform
from reelmart.plans.detail_cache import DetailCache
from reelmart.plans.incremental import MergedFact
from reelmart.scaling.joins import join_lookup
from reelmart.schemas import WORKING_SCHEMAS, Star
from reelmart.sources.exports import EXPORT_ORDER, CsvExport, read_untyped_export
from reelmart.sources.reports import ReportLog
from reelmart.sources.stored import StoredTable

# Maps each star schema state to the states that last wrote its movie, month and fact tables.
WORKING_STARS = {
    "base": ("base", "base", "base"),
    "titled": ("titled", "base", "base"),
    "pruned": ("pruned", "pruned", "pruned"),
    "detailed": ("detailed", "pruned", "pruned"),
}
STAGING_TABLES = ("monthly_staging", "movie_activity_stats", "tmdb_movies")


class Warehouse:
    """The ``staging``, ``working`` and ``final`` layers, cache and reports under one root path.

    Each stage writes its own working tables, so a rerun never overwrites the stage's input.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.cache = DetailCache(spark, f"{root}/cache/detail_documents")
        self.loads = MergedFact(spark, f"{root}/working/loads")
        self.reports = ReportLog(spark, root)

    def staging(self, table: str) -> StoredTable:
        """Return a staging table, which is persisted for inspection."""
        return StoredTable(self.spark, f"{self.root}/staging/{table}")

    def working(self, state: str, table: str) -> StoredTable:
        """Return a star schema table as written by one stage."""
        return StoredTable(self.spark, f"{self.root}/working/{state}/{table}")

    def export(self, table: str) -> CsvExport:
        """Return the published CSV export of a star schema table."""
        return CsvExport(self.spark, f"{self.root}/final", table)

    def staging_export(self, table: str) -> CsvExport:
        """Return the CSV export of one of the :data:`STAGING_TABLES`."""
        return CsvExport(self.spark, f"{self.root}/staging_csv", table)

    def working_tables(self, state: str) -> list[StoredTable]:
        """Return the three tables for a state in :data:`WORKING_STARS`."""
        return [
            self.working(*location)
            for location in zip(WORKING_STARS[state], Star._fields)
        ]

    def working_star(self, state: str) -> Star:
        """Read the persisted star schema for the given state."""
        return Star(*[table.read() for table in self.working_tables(state)])

    def published_star(self) -> Star:
        """Read the star schema from the published exports."""
        return Star(*[self.export(table).read() for table in Star._fields])

    def published_view(self, *attributes: str) -> DataFrame:
        """Return a denormalized BI view of the exported fact table with the given attributes."""
        return self.with_published(self.export("fact_movie_month").read(), *attributes)

    def with_published(self, fact: DataFrame, *attributes: str) -> DataFrame:
        """Add the given attributes from the exported month and movie dimensions to ``fact``."""
        movies = self.export("dim_movie").read()
        months = self.export("dim_date").read()
        joined = join_lookup(fact, months, "month_key").join(movies, "movie_key")
        return joined.select(*fact.columns, *attributes)

    def adopt_export(self, table: str, path: str, state: str = "detailed") -> DataFrame:
        """Conform a loosely typed CSV export, overwrite the working table with it, and return it.

        Stages downstream of ``state`` can then run on it. Duplicate and null keys in a fact table
        are reported but not removed.
        """
        target_table = self.working_tables(state)[Star._fields.index(table)]
        untyped_df = read_untyped_export(self.spark, path, table)
        report = target_table.replace(conform.CONFORMERS[table](untyped_df))
        if table == "fact_movie_month":
            report |= audit.count_grain_violations(target_table.read()).first().asDict()
        self.reports.add(f"reloaded_{table}", report)
        return target_table.read()


class CsvWorkingTable:
    """A CSV-backed working table, whose files may come from another tool and be loosely typed."""

    def __init__(self, export: CsvExport):
        self.export = export

    def read(self) -> DataFrame:
        """Read the known columns by header name and cast them to the working schema."""
        table = self.export.table
        untyped_df = read_untyped_export(self.export.spark, self.export.folder(), table)
        return conform.conform_columns(
            untyped_df, WORKING_SCHEMAS[table], EXPORT_ORDER[table]
        )

    def fingerprint(self) -> str:
        """Return a string that changes when files are replaced by a stage or resized externally."""
        path = self.export.place
        if not path.exists():
            return ""
        marker = path / "_release"
        return f"{path.fingerprint()}, {marker.read_text() if marker.exists() else 'foreign'}"

    def replace(self, df: DataFrame, *metrics: Column) -> dict:
        """Overwrite like :meth:`StoredTable.replace`. Skips sorting, as no stage needs it."""
        observation = Observation()
        self.export.replace_as_is(
            df.observe(observation, F.expr("count(*) AS rows"), *metrics)
        )
        return observation.get


class CsvWarehouse(Warehouse):
    """A warehouse that stores intermediate tables as CSV in ``working/<state>/<table>``."""

    def working(self, state: str, table: str) -> CsvWorkingTable:
        return CsvWorkingTable(
            CsvExport(self.spark, f"{self.root}/working/{state}", table)
        )
