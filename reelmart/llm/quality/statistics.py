"""Per-document statistics over the full text, used as inputs to the quality rules."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession

from reelmart.llm.core import arrays
from reelmart.llm.core.tasks import Columns, make_chunked_udf
from reelmart.llm.core.words import (
    WHITE_SPACE,
    Spans,
    Words,
    to_utf8_bytes,
    window_hashes,
)

REPEAT_WINDOW = 8
SHORT_WORD_BYTES = 3

# Maps each character count to the UTF-8 leading bytes of the characters it includes.
_CHARACTER_CLASSES = {
    "word_chars": bytes(
        b for b in range(256) if b not in WHITE_SPACE and b >> 6 != 0b10
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": string.punctuation.encode(),
    "n_stops": b".",
    "n_exclamations": b"!?",
}
COUNT_FIELDS = (
    "n_words",
    "n_distinct_words",
    "n_short_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_CHARACTER_CLASSES,
)


def text_counts(spark: SparkSession, text_col: str | Column = "text") -> Column:
    """Return a struct column with the :data:`COUNT_FIELDS` of each text, all zero for null text.

    Words are split on ASCII whitespace and lines on line feeds; blank lines are ignored.
    ``n_dup_lines`` counts lines that duplicate an earlier line. ``n_repeat_words`` counts words
    covered by any 8-gram that occurs more than once in the text, including its first occurrence.
    """
    return make_chunked_udf(
        spark, _compute_counts, ", ".join(f"{name} bigint" for name in COUNT_FIELDS)
    )(text_col)


def _compute_counts(column: pa.Array) -> Columns:
    texts = to_utf8_bytes(column)
    words = Words(texts)
    hashes = words.hashes()
    lines_by_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    byte_histograms = np.array(
        [np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in texts]
    )
    text_indices, _ = arrays.distinct_per_list(hashes, words.counts)
    short_word_cumsum = arrays.sizes_to_offsets(
        words.ends - words.starts <= SHORT_WORD_BYTES
    )
    return {
        "n_words": words.counts,
        "n_distinct_words": np.bincount(text_indices, minlength=len(texts)),
        "n_short_words": np.diff(short_word_cumsum[words.firsts]),
        "n_repeat_words": _find_repeated_windows(words, hashes)
        .merged()
        .covered(len(texts)),
        "n_lines": [len(lines) for lines in lines_by_text],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_by_text],
        **{
            name: byte_histograms[:, list(lead_bytes)].sum(axis=1)
            for name, lead_bytes in _CHARACTER_CLASSES.items()
        },
    }


def _find_repeated_windows(words: Words, hashes: np.ndarray) -> Spans:
    starts, window_counts = words.windows(REPEAT_WINDOW)
    text_indices = arrays.list_parent_indices(window_counts)
    keys = window_hashes(hashes, REPEAT_WINDOW)[starts] + text_indices.view(np.uint64)
    order = np.argsort(keys)
    duplicate_indices = order[
        arrays.duplicate_run_mask(arrays.run_start_mask(keys[order]))
    ]
    text_indices = text_indices[duplicate_indices]
    starts = starts[duplicate_indices] - words.firsts[text_indices]
    return Spans(text_indices, starts, starts + REPEAT_WINDOW)
