"""Store web pages as WARC files and retrieve them through a capture index."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.archives.capture_index import (
    BLOCK_LINES,
    CAPTURE_SCHEMA,
    CaptureIndex,
)
from reelmart.llm.archives.files import SharedFolder, read_gzip_member
from reelmart.llm.archives.records import Record, build_warcinfo_record
from reelmart.llm.core.tasks import map_rows
from reelmart.scaling.joins import join_lookup
from reelmart.scaling.ranking import first_per_group
from reelmart.sources.folders import Place
from reelmart.sources.scratch import ScratchTable, materialize

# Reads are partitioned across tasks by file and by byte ranges of this size.
_CHUNK_BYTES = 1 << 20
_RECORD_SCHEMA = """
    page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string,
    refers_to bigint, refers_to_url string, payload binary
"""


@dataclass(frozen=True)
class ArchiveConfig:
    """Minimum payload size for deduplication, and target sizes for WARC files and index blocks."""

    min_revisit_bytes: int = 1000
    file_bytes: int = 1 << 30
    block_lines: int = BLOCK_LINES


class WebArchive:
    """A directory with WARC files in ``records`` and an ``index`` that tracks the committed ones."""

    def __init__(self, spark: SparkSession, path: str):
        self._place = Place(spark, path)
        self._records = SharedFolder(spark, f"{path}/records")
        self.index = CaptureIndex(spark, f"{path}/index")

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        layout: ArchiveConfig = ArchiveConfig(),
    ) -> None:
        """Write one record per (``page_id``, ``url``, ``html``) row to a new archive.

        The payload is the UTF-8 encoded HTML, with null treated as empty. Identical payloads of at
        least ``min_revisit_bytes`` are deduplicated: rows with the largest id become responses and
        the rest become revisits that refer to them. A null id sorts lowest. A missing URL becomes
        ``about:blank``, and spaces and control characters in a URL become ``%20``.
        """
        if (self._place / "index/parts").exists():
            raise FileExistsError(f"{self._place.path} already holds an archive")
        capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
        write_partition = partial(
            _write_warc_files,
            self._records,
            f"{capture_time:%Y-%m-%dT%H:%M:%SZ}",
            layout,
        )
        captures = ScratchTable(
            map_rows(_build_records(pages, layout), write_partition, CAPTURE_SCHEMA)
        )
        self.index.write(
            captures.rows, f"{capture_time:%Y%m%d%H%M%S}", layout.block_lines
        )
        captures.discard()

    def read(self, captures: DataFrame) -> DataFrame:
        """Read the :class:`Record` for each capture from the index, with one range read each."""
        locations = (
            captures.select("file", "offset", "length")
            .repartition("file", F.expr(f"offset DIV {_CHUNK_BYTES}"))
            .sortWithinPartitions("file", "offset")
        )
        return map_rows(
            locations, partial(_read_warc_records, self._records), _RECORD_SCHEMA
        )

    def fetch(self, captures: DataFrame) -> DataFrame:
        """Like :meth:`read`, but resolve each revisit's payload from the response it refers to.

        Each referenced response is read once for all its revisits. A missing one raises an error.
        """
        captures = materialize(captures)
        revisits = materialize(
            self.read(captures.filter("record_type = 'revisit'")).drop("payload")
        )
        candidates = self.index.of_urls(revisits.selectExpr("refers_to_url AS url"))
        revisit_digests = revisits.selectExpr("payload_digest AS digest").distinct()
        responses = join_lookup(
            candidates.filter("record_type = 'response'"),
            revisit_digests,
            "digest",
            "semi",
        )
        response_records = self.read(
            first_per_group(responses, ["digest"], ["file", "offset"])
        )
        payloads = response_records.select("payload_digest", "payload")
        missing_response_error = F.expr(
            "raise_error('no response has the digest ' || payload_digest)"
        )
        resolved_revisits = join_lookup(
            revisits, payloads, "payload_digest", "left"
        ).withColumn("payload", F.coalesce("payload", missing_response_error))
        return self.read(captures.filter("record_type = 'response'")).unionByName(
            resolved_revisits
        )


def _build_records(pages: DataFrame, layout: ArchiveConfig) -> DataFrame:
    hashed_pages = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "make_valid_utf8(url) AS url",
        "binary(nvl(html, '')) payload",
    ).selectExpr("*", "length(payload) AS size", "sha1(payload) AS digest")
    duplicate_digests = materialize(
        hashed_pages.filter(f"size >= {layout.min_revisit_bytes:d}")
        .groupBy("digest")
        .agg(
            F.expr("max(struct(page_id, url)) AS response"),
            F.expr("count(*) AS copies"),
        )
        .filter("copies > 1")
    )
    is_revisit = "response IS NOT NULL AND NOT page_id <=> response.page_id"
    return join_lookup(hashed_pages, duplicate_digests, "digest", "left").selectExpr(
        "page_id",
        "url",
        f"if({is_revisit}, 'revisit', 'response') AS record_type",
        "size",
        "digest",
        f"if({is_revisit}, response.page_id, NULL) AS refers_to",
        f"if({is_revisit}, response.url, NULL) AS refers_to_url",
        f"if({is_revisit}, NULL, payload) AS payload",
    )


def _write_warc_files(
    folder: SharedFolder, date: str, layout: ArchiveConfig, rows: Iterator[tuple]
) -> Iterator[tuple]:
    records = map(Record._make, rows)
    for first_record in records:
        with folder.new_file(".warc.gz") as writer:
            writer.append(build_warcinfo_record(writer.name, date))
            for record in chain([first_record], records):
                byte_range = writer.append(record.serialized(date))
                yield record.url, record.record_type, record.payload_digest, writer.name, *byte_range
                if writer.size >= layout.file_bytes:
                    break


def _read_warc_records(
    folder: SharedFolder, places: Iterator[tuple]
) -> Iterator[Record]:
    for file_name, file_locations in groupby(places, itemgetter(0)):
        with folder.open(file_name) as file:
            for _, offset, length in file_locations:
                yield Record.parsed(read_gzip_member(file, offset, length))
