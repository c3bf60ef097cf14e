"""Conform working tables to the columns, column order and types of the published schemas."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.numeric import safe_cast
from reelmart.scaling.ranking import first_per_group
from reelmart.schemas import (
    DIM_DATE,
    DIM_MOVIE,
    FACT_KEY,
    FACT_MOVIE_MONTH,
    Schema,
    Star,
)


def conform_columns(df: DataFrame, schema: Schema, keys: Sequence[str]) -> DataFrame:
    """Select and cast the ``schema`` columns present in ``df``.

    Unparseable values, NaN and empty strings become null.
    """
    dtypes = dict(df.dtypes)
    if missing := [key for key in keys if key not in dtypes]:
        raise ValueError(f"the table lacks its key {', '.join(missing)}")
    names = [name for name in schema if name in dtypes]
    return df.select(
        [_cast_column(name, dtypes[name], schema[name]) for name in names]
    ).toDF(*names)


def deduplicate_by_key(
    df: DataFrame, key: str, prefer: Sequence[str] = ()
) -> DataFrame:
    """Keep the first row per key, ordered by the ``prefer`` columns ascending with nulls last.

    All other columns break ties, so the result does not depend on input order.
    """
    preferred = [name for name in prefer if name in df.columns]
    sort_columns = preferred + [name for name in df.columns if name not in preferred]
    return first_per_group(df, [key], [F.asc_nulls_last(name) for name in sort_columns])


def deduplicate_movies(dim_movie: DataFrame) -> DataFrame:
    """Resolve conflicting links by keeping the row with the smallest external IDs."""
    return deduplicate_by_key(dim_movie, "movie_key", prefer=("imdbId", "tmdbId"))


def conform_movies(dim_movie: DataFrame) -> DataFrame:
    """Conform the movie dimension to its published schema, with one row per movie."""
    return deduplicate_movies(conform_columns(dim_movie, DIM_MOVIE, ["movie_key"]))


def conform_months(dim_date: DataFrame) -> DataFrame:
    """Conform the month dimension to its published schema, with one row per month."""
    return deduplicate_by_key(
        conform_columns(dim_date, DIM_DATE, ["month_key"]), "month_key"
    )


def conform_facts(fact: DataFrame) -> DataFrame:
    """Conform the fact table. Unparseable counts become 0; duplicates are kept for the audit."""
    conformed = conform_columns(fact, FACT_MOVIE_MONTH, FACT_KEY)
    return conformed.fillna(
        0, [name for name in conformed.columns if name.endswith("_count")]
    )


CONFORMERS = {
    "dim_movie": conform_movies,
    "dim_date": conform_months,
    "fact_movie_month": conform_facts,
}


def conform_star(star: Star) -> Star:
    """Conform all three star tables to their published schemas."""
    return Star(*[CONFORMERS[table](df) for table, df in star._asdict().items()])


def _cast_column(name: str, source_type: str, target_type: str) -> Column:
    if target_type == "string":
        return F.expr(f"nullif(string({name}), '')")
    if source_type != target_type:
        return safe_cast(f"string({name})", target_type)
    return F.expr(f"nanvl({name}, NULL)" if target_type == "double" else name)
