"""Queries that run each corpus operator with default settings on the tables in a folder.

Results are summaries: sizes and checksums replace the texts and ids that the operators return.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.archives.archive import WebArchive
from reelmart.llm.contamination.search import find_contamination
from reelmart.llm.extraction.main_text import extract_main_text
from reelmart.llm.jaccard.join import find_similarity_groups
from reelmart.llm.quality.host_rules import evaluate_documents
from reelmart.llm.quality.rule_ensemble import fit_rule_ensemble
from reelmart.llm.sharding.shards import plan_shards
from reelmart.llm.substrings.repeats import mark_repeats
from reelmart.llm.tokens.packing import pack_documents, explode_pieces
from reelmart.sources.scratch import new_scratch_path

MIN_QUALITY_SCORE = 0.3


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark`` or ``pages``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def host_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text counts and whether it and its host pass the quality rules."""
    return evaluate_documents(corpus_table(spark, folder, "documents")).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *("base_failed", "kept", "host", "host_failure_rate", "host_rejected"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train the quality model, holding out the labels of 20% of ids, and score every document."""
    docs, labels = (
        corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    held_out = F.expr("crc32(binary(string(doc_id))) % 5 <=> 0")
    model = fit_rule_ensemble(docs, labels.filter(~held_out))
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return model.scored(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    extracted = extract_main_text(corpus_table(spark, folder, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shingle count and near-duplicate group."""
    return find_similarity_groups(corpus_table(spark, folder, "documents"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of eight shards of roughly equal byte size.

    Assignments depend on the whole corpus, so ``grown_shard`` (the assignment after adding a ninth
    shard) is always null.
    """
    docs = corpus_table(spark, folder, "documents")
    docs_with_checksum = docs.selectExpr(
        "doc_id", "text", "crc32(binary(nvl(text, ''))) AS text_crc32"
    )
    return plan_shards(docs_with_checksum).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) grown_shard",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return explode_pieces(
        pack_documents(corpus_table(spark, folder, "documents"))
    ).drop("ids")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words removed as repeats and a hash of the remaining text."""
    normalised_text = F.trim(F.regexp_replace("kept_text", r"\s{2,}|[\x09-\x0D]", " "))
    return mark_repeats(
        corpus_table(spark, folder, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.coalesce(normalised_text, F.lit("")), 256).alias("kept_sha256"),
    )


def archived_pages(
    spark: SparkSession, folder: str, output_path: str | None = None
) -> DataFrame:
    """Archive the pages, look up every URL in the index, and summarise the fetched payloads."""
    pages = corpus_table(spark, folder, "pages")
    archive = WebArchive(spark, output_path or new_scratch_path(spark, "archive"))
    archive.write(pages)
    return archive.fetch(archive.index.of_urls(pages)).selectExpr(
        "page_id",
        "bigint(length(payload)) AS payload_bytes",
        "sha1(payload) AS payload_digest",
        "record_type",
        "refers_to",
    )


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contaminated word count and a summary of matched benchmark items."""
    docs, benchmark = (
        corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )
