"""Assign a *node* id to each distinct text, so that exact duplicates are compared only once."""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.core import tasks
from reelmart.llm.core.documents import identity
from reelmart.llm.jaccard.segments import SimilarityConfig
from reelmart.scaling.joins import join_sized_lookup
from reelmart.sources.scratch import ScratchTable


class TextNodes:
    """Each row's ``node`` id, with its ``n_shingles`` in ``members`` and its text in ``texts``.

    The id is a fast 64-bit hash of the text. Collisions occur by chance among billions of texts and
    can also be crafted, so a cryptographic digest detects them and supplies the id for those texts.
    ``shingles`` is the total shingle count across all rows.
    """

    def __init__(self, docs: DataFrame, similarity: SimilarityConfig):
        digest = F.xxhash64(F.sha2("text", 256)).alias("digest")
        hashed_df = docs.select("doc_id", *identity(), digest, "text")
        count_udf = tasks.make_chunked_udf(
            docs.sparkSession, partial(_count_shingles, similarity), "n bigint"
        )
        doc_stats = ScratchTable(
            hashed_df.withColumn("n_shingles", count_udf("text")["n"]).drop("text"),
            shingles="nvl(sum(n_shingles), 0)",
        )
        self._ambiguous = ScratchTable(
            doc_stats.rows.groupBy("text_hash")
            .agg(F.expr("min(digest) != max(digest) AS is_ambiguous"))
            .filter("is_ambiguous")
        )
        self.shingles = doc_stats.figures["shingles"]
        self.members = self._named(doc_stats.rows).drop("digest")
        self.texts = self._named(hashed_df).select("node", "text")

    def _named(self, rows: DataFrame) -> DataFrame:
        if not self._ambiguous.size:
            return rows.withColumn("node", F.col("text_hash"))
        return (
            join_sized_lookup(
                rows, self._ambiguous.rows, self._ambiguous.size, "text_hash", "left"
            )
            .withColumn("node", F.expr("if(is_ambiguous, digest, text_hash)"))
            .drop("is_ambiguous")
        )


def _count_shingles(similarity: SimilarityConfig, texts: pa.Array) -> tasks.Columns:
    return {"n": similarity.hashed_sets(texts)[0]}
