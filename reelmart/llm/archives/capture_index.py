"""A sorted two-level capture index: compressed blocks and a sparse block index over them.

Lines are in CDXJ format and sorted by SURT key (the URL with its host reversed), so a domain's
captures are contiguous. Each task writes one part file: a sequence of blocks followed by their
block index. A lookup binary-searches the block indexes, then reads only the matching blocks by
byte range.
"""

import json
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import batched, chain, groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.archives.files import SharedFolder, read_gzip_member
from reelmart.llm.archives.records import PLACEHOLDER_URL
from reelmart.llm.core.documents import URL_HOST_PATTERN
from reelmart.llm.core.tasks import map_rows

BLOCK_LINES = 3000
CAPTURE_SCHEMA = "url string, record_type string, digest string, file string, offset long, length long"

_URL_PATTERN = rf"{URL_HOST_PATTERN}(:[^/?#]*)?([^?#]*)\??([^#]*)"
_KEY_RANGE_SCHEMA = (
    "first string, last string, file string, offset bigint, length bigint"
)


class KeyRange(NamedTuple):
    """The key range and file location of a block or a block index."""

    first: str
    last: str
    file: str
    offset: int
    length: int


def to_surt_key(url: str) -> Column:
    """The key of a URL: ``https://www.News.example.org/a?y=2&x=1#top`` gives
    ``org,example,news)/a?x=1&y=2``. Usual ports are dropped. Null and empty URLs share one key.
    """
    url_or_placeholder = F.coalesce(
        F.nullif(F.make_valid_utf8(url), F.lit("")), F.lit(PLACEHOLDER_URL)
    )
    normalized = F.lower(
        F.regexp_replace(url_or_placeholder, r"[\x00-\x20\x7f]", "%20")
    )
    host, port, path, query = (
        F.regexp_extract(normalized, _URL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    sorted_query = F.array_join(F.sort_array(F.split(query, "&")), "&")
    return F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","),
        F.regexp_replace(port, "^:(80|443)?$", ""),
        F.lit(")"),
        F.regexp_replace(path, "^/?", "/"),
        F.regexp_replace(sorted_query, "^(?!$)", "?"),
    )


class CaptureIndex:
    """A capture index stored in a directory."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = SharedFolder(spark, path)
        self._parts = f"{path}/parts"

    def write(
        self, captures: DataFrame, timestamp: str, block_lines: int = BLOCK_LINES
    ) -> None:
        """Index captures. The part manifest is committed last and never overwrites an existing one.

        The sort order includes the record location, so one URL's captures may span many parts.
        """
        capture_json = F.to_json(
            F.struct("url", "record_type", "digest", "file", "offset", "length")
        )
        sorted_captures = captures.withColumn("key", to_surt_key("url")).orderBy(
            "key", "file", "offset"
        )
        lines = sorted_captures.select(
            F.concat_ws(" ", "key", F.lit(timestamp), capture_json)
        )
        parts = map_rows(
            lines, partial(_write_part, self._folder, block_lines), _KEY_RANGE_SCHEMA
        )
        parts.write.parquet(self._parts)

    def of_urls(self, urls: DataFrame) -> DataFrame:
        """Return the captures whose SURT key matches that of any ``url``, without duplicates."""
        keys = urls.select(to_surt_key("url").alias("low"))
        return self._between(keys.selectExpr("low", "low || '!' AS high"))

    def of_domains(self, domains: DataFrame) -> DataFrame:
        """Return the captures of any ``domain`` or its subdomains on any port, without duplicates."""
        hosts = domains.select(
            F.substring_index(to_surt_key("domain"), ")", 1).alias("host")
        )
        ranges_sql = "stack(2, host || ')', host || '-', host || ':', host || ';') AS (low, high)"
        return self._between(hosts.selectExpr(ranges_sql))

    def _between(self, ranges: DataFrame) -> DataFrame:
        """Return the captures whose key falls in any half-open range [``low``, ``high``).

        The part manifest is broadcast, since it has only one row per task that wrote the index.
        """
        manifest_rows = (
            self._spark.read.schema(_KEY_RANGE_SCHEMA).parquet(self._parts).collect()
        )
        parts = self._spark.sparkContext.broadcast(
            sorted(KeyRange(*row) for row in manifest_rows)
        )
        block_lookups = map_rows(
            ranges.distinct().orderBy("low"),
            partial(_find_blocks, self._folder, parts),
            "file string, offset bigint, length bigint, low string, high string",
        )
        by_block = block_lookups.repartition("file", "offset").sortWithinPartitions(
            "file", "offset"
        )
        lines = map_rows(
            by_block, partial(_read_blocks, self._folder), "key string, json string"
        )
        captures = lines.select(
            "key", F.from_json("json", CAPTURE_SCHEMA).alias("capture")
        )
        return captures.select("key", "capture.*")


def _write_part(
    folder: SharedFolder, block_lines: int, rows: Iterator[tuple]
) -> Iterator[KeyRange]:
    blocks = batched((line for (line,) in rows), block_lines)
    if first_block := next(blocks, None):
        with folder.new_file(".cdx.gz") as writer:
            block_index = [
                KeyRange(
                    _extract_key(block[0]),
                    _extract_key(block[-1]),
                    writer.name,
                    *writer.append(_encode_block(block)),
                )
                for block in chain([first_block], blocks)
            ]
            byte_range = writer.append(json.dumps(block_index).encode())
        yield KeyRange(
            block_index[0].first, block_index[-1].last, writer.name, *byte_range
        )


def _find_blocks(
    folder: SharedFolder, parts: Broadcast, ranges: Iterator[tuple]
) -> Iterator[tuple]:
    @lru_cache(maxsize=4)
    def load_block_index(part: KeyRange) -> list[KeyRange]:
        with folder.open(part.file) as file:
            return [
                KeyRange(*entry)
                for entry in json.loads(
                    read_gzip_member(file, part.offset, part.length)
                )
            ]

    for low, high in ranges:
        for part in _find_overlapping_ranges(parts.value, low, high):
            for block in _find_overlapping_ranges(load_block_index(part), low, high):
                yield block.file, block.offset, block.length, low, high


def _read_blocks(folder: SharedFolder, wanted: Iterator[tuple]) -> Iterator[tuple]:
    for (file_name, offset, length), ranges in groupby(wanted, itemgetter(0, 1, 2)):
        with folder.open(file_name) as file:
            lines = read_gzip_member(file, offset, length).decode().split("\n")[:-1]
        keys, matched_indices = [_extract_key(line) for line in lines], set()
        for *_, low, high in ranges:
            matched_indices.update(
                range(bisect_left(keys, low), bisect_left(keys, high))
            )
        yield from (
            (keys[i], lines[i].split(" ", 2)[2]) for i in sorted(matched_indices)
        )


def _find_overlapping_ranges(
    key_ranges: Sequence[KeyRange], low: str, high: str
) -> Sequence[KeyRange]:
    start = bisect_left(key_ranges, low, key=attrgetter("last"))
    return key_ranges[
        start : bisect_left(key_ranges, high, start, key=attrgetter("first"))
    ]


def _extract_key(line: str) -> str:
    return line[: line.index(" ")]


def _encode_block(lines: Sequence[str]) -> bytes:
    return "\n".join([*lines, ""]).encode()
