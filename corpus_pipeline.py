"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve the document schema.
"""

from pyspark.sql import DataFrame, SparkSession

from reelmart.llm.contamination.search import filter_uncontaminated
from reelmart.llm.jaccard.join import drop_near_duplicates
from reelmart.llm.quality.host_rules import filter_accepted
from reelmart.llm.queries import corpus_table
from reelmart.llm.substrings.repeats import remove_repeats
from reelmart.llm.tokens.packing import pack_documents, explode_pieces
from reelmart.sources.scratch import ScratchTable


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive documents, and all documents from hosts with a high failure rate."""
    return filter_accepted(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of exact or near duplicates."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate spans of 20 or more words, keeping the first occurrence in the corpus."""
    return remove_repeats(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote a benchmark item, since they often contain its answer too."""
    return filter_uncontaminated(docs, corpus_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return each chunk with its token IDs and position."""
    return explode_pieces(pack_documents(docs))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("substring_dedup", substring_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output."""
    docs = corpus_table(spark, sf_dir, "documents")
    current_table = None
    for _, stage in STAGES:
        previous_table = current_table
        current_table = ScratchTable(stage(spark, docs, sf_dir))
        docs = current_table.rows
        if previous_table:
            previous_table.discard()
    return docs
