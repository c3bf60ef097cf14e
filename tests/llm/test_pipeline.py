"""End-to-end test that each pipeline stage processes the output of the previous stage."""

import numpy as np

import corpus_pipeline
from tests.llm import corpus
from tests.llm.test_tokens import load_reference_tokenizer
from tests.support import make_df, collect_rows


def test_packed_sequences_contain_only_clean_text(spark, tmp_path):
    first, second, third, passage, benchmark_text = (
        corpus.prose(seed, 120) for seed in range(5)
    )
    texts = {
        1: f"{first} {passage}",
        2: f"{first} {passage}",
        3: f"{first} {passage} almost",
        4: f"{second} {passage}\nend",
        5: f"{third} {' '.join(benchmark_text.upper().split()[30:42])}",
        6: "too short",
        7: "over and over " * 40,
        8: None,
        9: corpus.prose(9, 5000),
    }
    rows = [
        (doc_id, text, "en", "site", len(text or "")) for doc_id, text in texts.items()
    ]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    docs = corpus.with_conflicting_columns(make_df(spark, schema, [*rows, rows[-1]]))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark = make_df(spark, "item_id bigint, text string", [(1, benchmark_text)])
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")

    tokens_by_doc = {}
    chunks = corpus_pipeline.run(spark, str(tmp_path))
    for doc_id, _, token_bytes in collect_rows(chunks, "doc_id", "start", "ids"):
        tokens_by_doc.setdefault(doc_id, []).extend(
            np.frombuffer(token_bytes, "<u4").tolist()
        )
    decoded = {
        doc_id: load_reference_tokenizer().decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    }
    assert decoded == {1: texts[1], 4: f"{second} end", 9: texts[9]}
