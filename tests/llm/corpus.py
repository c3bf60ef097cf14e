"""Small test corpora. All texts are synthetic, and some are intentionally malformed."""

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df, get_sample_dir

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "counts",
        "host",
        "kept",
        "id_order",
        "text_hash",
        "node",
        "spans",
        "cut",
        "found",
    ),
    *("size", "shard", "group", "score", "words", "label", "new", "edits", "odd.name"),
)


def prose(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate reproducible random text with occasional line breaks."""
    rng = random.Random(seed)
    return "".join(
        f"w{rng.randrange(vocabulary)}" + ("\n" if rng.random() < 0.03 else " ")
        for _ in range(num_words)
    ).strip()


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return ``(doc_id, text)`` rows covering edge cases.

    Includes nulls, blanks, non-ASCII text, duplicate IDs and rows, and very long texts and words.
    """
    duplicate_text = prose(1, 60)
    return [
        (-(2**63), prose(2, 40)),
        (2**63 - 2, prose(2, 40)),
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\v\f "),
        (9004, "one"),
        (
            9005,
            "Ünï çödé\u00a0joined \u2003 😀 漢字 İ\x00nul\x1c it's  \n\n 12,5 <|endoftext|> "
            * 9,
        ),
        (9006, duplicate_text),
        (9006, duplicate_text),
        (9007, prose(3, 50)),
        (9007, prose(4, 50)),
        (None, duplicate_text + " and a tail"),
        (None, None),
        (9008, "again " * 300),
        (9009, "x" * 70_000 + " " + "x" * 69_999 + "y"),
        (9010, prose(5, 60_000)),
        (9011, "a line\n\na line\n a line\n \na line\r\n# * $ % & | < >"),
    ]


def read_sample_rows(table_name: str, *columns: str, scale: str = "odd") -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    table = pq.read_table(f"{get_sample_dir(scale)}/{table_name}.parquet")
    return list(zip(*(table[name].to_pylist() for name in columns)))


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of ``(doc_id, text)`` rows with extra columns to test name collisions."""
    return with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", rows)
    ).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in :data:`CONFLICTING_COLUMNS`."""
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return (text or "").encode().lower().decode()


def word_ngrams(words: list[str], n: int) -> list[tuple[str, ...]]:
    """Return all n-grams of ``n`` consecutive words."""
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls last, matching the order of ``collect_rows``."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
