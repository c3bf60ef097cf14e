"""Helpers to annotate and filter documents while preserving their other columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.scaling.joins import join_sized_lookup
from reelmart.sources.scratch import ScratchTable

IDENTITY_COLUMNS = ["id_order", "text_hash"]
# Matches the start of a lowercase URL and captures the host without its ``www`` prefix.
URL_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#:]*)"


def identity(*extra_columns: Column) -> list[Column]:
    """Return two non-null numeric key columns that identify documents and order them by id.

    The second is a hash of the text and ``extra_columns``.
    """
    id_order = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(2**63 - 1))
    return [
        id_order.alias(IDENTITY_COLUMNS[0]),
        F.xxhash64("text", *extra_columns).alias(IDENTITY_COLUMNS[1]),
    ]


def wrap_rows(docs: DataFrame, *columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``columns``."""
    return docs.select(F.struct("*").alias("row"), *columns)


def unwrap_rows(rows: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct. ``results`` replace columns of the same name or are appended."""
    names = rows.schema["row"].dataType.names
    columns = {name.lower(): F.col("row")[name].alias(name) for name in names}
    columns |= {name.lower(): result.alias(name) for name, result in results.items()}
    return rows.select(*columns.values())


def exclude_documents(
    docs: DataFrame, exclusions: DataFrame, *extra_columns: Column
) -> DataFrame:
    """Anti-join ``docs`` with ``exclusions`` on :func:`identity`. A small list avoids a shuffle."""
    excluded_keys = ScratchTable(exclusions.select(IDENTITY_COLUMNS).distinct())
    rows = wrap_rows(docs, *identity(*extra_columns))
    return unwrap_rows(
        join_sized_lookup(
            rows, excluded_keys.rows, excluded_keys.size, IDENTITY_COLUMNS, "anti"
        )
    )
