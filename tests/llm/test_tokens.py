"""Test sequence packing and incremental token counts against full-text tokenization."""

import os
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelmart.llm import queries
from reelmart.llm.tokens import counts, encoding, packing
from tests.llm import corpus
from tests.support import make_df, get_physical_plan, collect_rows, get_sample_dir

TOKENIZER_PATH = Path(os.environ["TOKENIZER_DIR"], encoding.DEFAULT_TOKENIZER)
EDITS_SCHEMA = (
    "doc_id bigint, edit_id bigint, start bigint, length bigint, replacement string"
)
EDGE_CASE_CHARS = (
    "ab st'1.é漢😀 \n\t\r\v\x00\x1c\x85\xa0\u1680\u180e\u2003\u2028\u3000\ufeff"
)


@cache
def load_reference_tokenizer():
    tokenizer = Tokenizer.from_file(str(TOKENIZER_PATH))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(text):
    return load_reference_tokenizer().encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text(EDGE_CASE_CHARS, max_size=30) | st.text(max_size=10), max_size=6)
)
def test_pre_token_encoding_matches_reference_tokenizer(texts):
    encoded = encoding.get_encoder(TOKENIZER_PATH.read_text()).encode(
        [t.encode() for t in texts]
    )
    assert [ids.tolist() for ids in encoded.ids_by_text()] == [
        reference_token_ids(t) for t in texts
    ]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        encoding.broadcast_tokenizer(
            spark, str(TOKENIZER_PATH.with_name("word_bpe_49k.json"))
        )


def test_sample_packing_is_lossless_and_dense_without_shuffle(spark):
    ids_by_doc = {
        i: [*reference_token_ids(t), 1]
        for i, t in corpus.read_sample_rows("documents", "doc_id", "text")
    }
    result_df = queries.packed_pieces(spark, get_sample_dir("odd"))
    pieces = result_df.toArrow()
    doc_offsets = Counter()
    sequence_lengths = Counter()
    for doc_id, start, length, checksum, doc_tokens, *_ in collect_rows(pieces):
        assert (start, doc_tokens) == (
            doc_offsets[doc_id],
            len(ids_by_doc[doc_id]),
        ) and length > 0
        assert checksum == zlib.crc32(
            np.array(ids_by_doc[doc_id][start : start + length], "<u4")
        )
        doc_offsets[doc_id] += length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    for sequence_id, offset, length in collect_rows(
        pieces, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(
        sequence_lengths.values()
    ) <= 2048 and sequence_lengths.total() > 0.98 * 2048 * len(sequence_lengths)
    assert "Exchange" not in get_physical_plan(result_df)


@pytest.mark.parametrize("max_padding", [0.0, 0.05, 1.0])
def test_packing_respects_size_classes_and_preserves_edge_case_rows(spark, max_padding):
    rows = [
        (n, corpus.prose(n, n % 70)) for n in range(300)
    ] + corpus.make_edge_case_documents()
    config = packing.PackingConfig(capacity=128, classes=8, max_padding=max_padding)
    actual = Counter()
    for sequence in packing.pack_documents(
        corpus.documents(spark, rows), config
    ).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) == sequence.n_tokens <= 128
        if sequence.size_class:
            assert [128 // p.length for p in sequence.pieces] == [
                len(sequence.pieces)
            ] * (sequence.size_class)
        for p in sequence.pieces:
            actual.update(
                (p.doc_id, p.start + k, ids[p.offset + k]) for k in range(p.length)
            )
    assert actual == Counter(
        (doc_id, pos, token)
        for doc_id, t in rows
        for pos, token in enumerate([*reference_token_ids(t), 1])
    )


def reference_edited_documents(rows, edits):
    edits_by_doc = defaultdict(list)
    for doc_id, _, *edit in sorted(
        {e for e in edits if e[0] is not None and e[2] is not None}
    ):
        edits_by_doc[doc_id].append(edit)
    for doc_id, text in rows:
        for start, length, replacement in edits_by_doc[doc_id]:
            text = text or ""
            end = start + max(length or 0, 0)
            text = text[: max(start, 0)] + (replacement or "") + text[max(end, 0) :]
        yield doc_id, text


def generate_random_edits(rng, rows, first_edit_id):
    return [
        (
            doc_id,
            first_edit_id + 100 * row_index + edit_index,
            rng.randint(-3, len(text or "") + 3),
            rng.choice([None, -1, 0, 1, 1, 5, 200, 10**6 if doc_id == 3 else 2]),
            rng.choice(
                [
                    None,
                    "",
                    "".join(rng.choices(EDGE_CASE_CHARS, k=4)),
                    corpus.prose(edit_index, 150),
                ]
            ),
        )
        for row_index, (doc_id, text) in enumerate(rows)
        for edit_index in range(rng.randrange(12))
    ]


@pytest.mark.parametrize("edits_per_pass", [100, 6])
def test_token_counts_match_reference_after_two_edit_logs(spark, edits_per_pass):
    rng = random.Random(edits_per_pass)
    rows = [
        (n, "".join(rng.choices(EDGE_CASE_CHARS, k=rng.randrange(900))))
        for n in range(80)
    ]
    rows += corpus.make_edge_case_documents()
    counts_df = counts.count_tokens(corpus.documents(spark, rows))
    for first_edit_id in (0, 10**6):
        edits = generate_random_edits(rng, rows, first_edit_id)
        edits += [
            *edits[:5],
            (1, -1, None, 3, "no start"),
            (-5, 0, 0, 0, "no document"),
        ]
        edits_df = corpus.with_conflicting_columns(make_df(spark, EDITS_SCHEMA, edits))
        counts_df = counts.apply_edits(
            counts_df, edits_df, edits_per_pass=edits_per_pass
        )
        rows = list(reference_edited_documents(rows, edits))
    expected = [(doc_id, text, len(reference_token_ids(text))) for doc_id, text in rows]
    assert collect_rows(counts_df, "doc_id", "text", "n_tokens") == corpus.sort_rows(
        expected
    )


def test_small_edit_reencodes_only_short_span_of_long_document(spark):
    text = corpus.prose(1, 50_000)
    counts_df = counts.count_tokens(corpus.documents(spark, [(1, text), (2, text)]))
    edited_df = counts.apply_edits(
        counts_df, make_df(spark, EDITS_SCHEMA, [(1, 0, 100_000, 2, "xyz ")])
    )
    edited_row, unedited_row = collect_rows(
        edited_df, "doc_id", "n_edits", "n_tokens", "n_reencoded_chars"
    )
    assert edited_row[:3] == (
        1,
        1,
        len(reference_token_ids(text[:100_000] + "xyz " + text[100_002:])),
    )
    assert 0 < edited_row[3] < 250
    assert unedited_row == (2, 0, len(reference_token_ids(text)), 0)


def test_empty_tables(spark):
    empty_df = corpus.documents(spark, [])
    assert packing.pack_documents(empty_df).collect() == []
    assert (
        counts.apply_edits(
            counts.count_tokens(empty_df), make_df(spark, EDITS_SCHEMA, [])
        ).collect()
        == []
    )
