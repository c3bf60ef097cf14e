"""Path resolution and readers for the raw inputs."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelmart.schemas import RAW_SCHEMAS, to_ddl
from reelmart.sources import delimited
from reelmart.sources.document_files import read_document_files
from reelmart.sources.folders import Place
from reelmart.sources.title_dumps import read_dump

Reader = Callable[[SparkSession, str], DataFrame]


def _with_default_arrival_time(reader: Reader) -> Reader:
    """Wrap a reader to use event time as the arrival time, which event files do not record."""
    return lambda spark, path: reader(spark, path).selectExpr(
        "*", "event_sec AS landed_sec"
    )


def _read_documents(spark: SparkSession, path: str) -> DataFrame:
    return read_document_files(spark, path).withColumnRenamed("file_id", "tmdb_id")


def _read_responses(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.json(
        path, schema=to_ddl(RAW_SCHEMAS["detail_responses"]), mode="FAILFAST"
    )


def _read_drops(spark: SparkSession, path: str) -> DataFrame:
    files_df = spark.read.text(path, wholetext=True)
    return files_df.selectExpr("_metadata.file_name", "value AS file_text")


# Published file name and reader for each input, used when it is not provided as Parquet.
PUBLISHED_FILES: Mapping[str, tuple[str, Reader]] = {
    "movie_ratings": (
        "ratings.csv",
        _with_default_arrival_time(delimited.read_ratings_csv),
    ),
    "movie_tags": ("tags.csv", _with_default_arrival_time(delimited.read_tags_csv)),
    "movies": ("movies.csv", delimited.read_movies_csv),
    "movie_links": ("links.csv", delimited.read_links_csv),
    "title_basics": ("title.basics.tsv.gz", partial(read_dump, dump="title_basics")),
    "title_ratings": ("title.ratings.tsv.gz", partial(read_dump, dump="title_ratings")),
    "title_crew": ("title.crew.tsv.gz", partial(read_dump, dump="title_crew")),
    "name_basics": ("name.basics.tsv.gz", partial(read_dump, dump="name_basics")),
    "detail_documents": ("details", _read_documents),
    "detail_responses": ("responses.jsonl", _read_responses),
    "rating_drops": ("drops", _read_drops),
}

# Cached documents and responses do not exist until the first fetch.
OPTIONAL_INPUTS = ("detail_documents", "detail_responses")


@dataclass(frozen=True)
class RawInputs:
    """Access to raw tables by name, e.g. ``inputs["movies"]``, with their declared schemas.

    Paths resolve in order: an override in ``places``, then ``<folder>/<name>.parquet``, then the
    input's published file in ``folder``. Paths ending in ``.parquet`` are read as Parquet.
    ``conditions`` maps input names to SQL predicates that filter their rows.
    """

    spark: SparkSession
    folder: str
    places: Mapping[str, str] = field(default_factory=dict)
    conditions: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if unknown := sorted({*self.places, *self.conditions} - set(RAW_SCHEMAS)):
            raise ValueError(f"unknown inputs: {', '.join(unknown)}")

    def place(self, name: str) -> Place:
        """Resolve the path of the named input."""
        if name in self.places:
            return Place(self.spark, self.places[name])
        input_dir = Place(self.spark, self.folder)
        parquet_path = input_dir / f"{name}.parquet"
        return (
            parquet_path
            if parquet_path.exists()
            else input_dir / PUBLISHED_FILES[name][0]
        )

    def __getitem__(self, name: str) -> DataFrame:
        df = self._read(name)
        return df.filter(self.conditions[name]) if name in self.conditions else df

    def _read(self, name: str) -> DataFrame:
        location = self.place(name)
        schema = to_ddl(RAW_SCHEMAS[name])
        if location.path.endswith(".parquet"):
            return self.spark.read.schema(schema).parquet(location.path)
        if location.exists():
            return PUBLISHED_FILES[name][1](self.spark, location.path)
        if name in OPTIONAL_INPUTS and name not in self.places:
            return self.spark.createDataFrame([], schema).limit(0)
        raise FileNotFoundError(
            f"input {name} is neither a Parquet table nor at {location.path}"
        )
