"""Learn themes from tags by non-negative matrix factorization (NMF) of the movie-tag matrix.

Most movies have only a few tags. On such short documents, NMF gives more distinct and balanced
themes than latent Dirichlet allocation, in fewer iterations. Movie and tag factors both stay
distributed; only a theme-by-theme matrix is collected to the driver.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.scaling.joins import join_lookup
from reelmart.scaling.ranking import top_per_group
from reelmart.sources.scratch import ScratchTable, materialize

# Keeps the normal equations nonsingular when themes are identical or empty.
RIDGE_PENALTY = 0.01
TAGS_PER_LABEL = 3

Batches = Iterator[pa.RecordBatch]


def extract_movie_themes(
    tags: DataFrame, themes: int = 24, tolerance: float = 0.01
) -> DataFrame:
    """Return all themes of each tagged movie, ranked by descending weights that sum to 1.

    Training stops when the relative gain in the explained sum of squares is at most ``tolerance``.
    Each theme is labelled with its most representative tags. A movie that matches no theme gets
    uniform weights.
    """
    tag_counts = materialize(
        tags.groupBy("movie_id", "tag").agg(F.expr("count(DISTINCT user_id) AS users"))
    )
    movie_factors = _fit_theme_weights(
        materialize(_build_tfidf_matrix(tag_counts)), themes, tolerance
    )
    movie_window = "PARTITION BY movie_id"
    weights = materialize(
        movie_factors.selectExpr("*", "posexplode(factors) AS (theme, part)")
        .filter("part > 0 OR array_max(factors) = 0")
        .selectExpr(
            "movie_id",
            f"row_number() OVER ({movie_window} ORDER BY part DESC, theme) AS place",
            "theme",
            f"nvl(try_divide(part, sum(part) OVER ({movie_window})), 1 / {themes}) AS weight",
        )
    )
    return join_lookup(
        weights, materialize(_label_themes(tag_counts, weights)), "theme"
    )


def _build_tfidf_matrix(tag_counts: DataFrame) -> DataFrame:
    """Build the TF-IDF matrix, L2-normalized per movie, with tags hashed to 64-bit keys."""
    terms = tag_counts.selectExpr("movie_id", "xxhash64(tag) AS tag_key", "users")
    num_movies = tag_counts.select("movie_id").distinct().count()
    idf = terms.groupBy("tag_key").agg(
        F.expr(f"log1p({num_movies} / count(*)) AS rarity")
    )
    tfidf = join_lookup(terms, idf, "tag_key").selectExpr(
        "*", "(1 + ln(users)) * rarity raw"
    )
    norms = tfidf.groupBy("movie_id").agg(F.expr("sqrt(sum(raw * raw)) AS norm"))
    with_norms = join_lookup(tfidf, norms, "movie_id")
    return with_norms.selectExpr("movie_id", "tag_key", "raw / norm AS value")


class _Factors:
    """A materialized factor matrix with one row per key, fitted by non-negative least squares.

    The fixed factor matrix is given by its ``products`` with the input rows and by ``fixed_gram``.
    ``gram`` is the Gram matrix of the fitted factors, and ``agreement`` is the sum of their dot
    products with ``products``. Each task writes its partial sums of both in a row with a null key.
    """

    def __init__(self, products: DataFrame, key: str, fixed_gram: np.ndarray):
        themes = len(fixed_gram)
        regularized_gram = fixed_gram + RIDGE_PENALTY * np.eye(themes)

        # These closures capture only plain values, so executors do not need this package installed.
        def solve_nnls(rhs: np.ndarray) -> np.ndarray:
            """Clip the unconstrained solution, then run coordinate descent until convergence."""
            solution = np.maximum(rhs @ np.linalg.inv(regularized_gram), 0)
            previous = np.inf
            while abs(solution - previous).sum() > 0.01 * solution.sum():
                previous = solution.copy()
                for theme, row in enumerate(regularized_gram):
                    step = (rhs[:, theme] - solution @ row) / row[theme]
                    solution[:, theme] = np.maximum(solution[:, theme] + step, 0)
            return solution

        def solve_partition(batches: Batches) -> Batches:
            def to_record_batch(keys: pa.Array, matrix: np.ndarray) -> pa.RecordBatch:
                offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
                rows = pa.ListArray.from_arrays(offsets, matrix.ravel())
                return pa.record_batch([keys, rows], names=[key, "factors"])

            sums = np.zeros(themes * themes + 1)
            for batch in batches:
                rhs = batch["products"].flatten().to_numpy().reshape(-1, themes)
                factors = solve_nnls(rhs)
                sums += np.append(factors.T @ factors, (rhs * factors).sum())
                yield to_record_batch(batch[key], factors)
            yield to_record_batch(pa.nulls(1, pa.int64()), sums[None])

        self.key = key
        self.table = ScratchTable(
            products.mapInArrow(solve_partition, f"{key} long, factors array<double>")
        )
        self.rows = self.table.rows.filter(f"{key} IS NOT NULL")
        partial_sums = self.table.rows.filter(f"{key} IS NULL").selectExpr(
            "posexplode(factors)"
        )
        totals = np.zeros(themes * themes + 1)
        for position, total in partial_sums.groupBy("pos").sum("col").collect():
            totals[position] = total
        self.gram = totals[:-1].reshape(themes, themes)
        self.agreement = totals[-1]

    def opposite(self, tfidf: DataFrame, key: str) -> tuple["_Factors", float]:
        """Solve for the other factor matrix and return it with the explained sum of squares.

        Each theme column of this matrix is L2-normalized first.
        """
        norms = np.sqrt(np.diag(self.gram))
        scale = np.divide(1, norms, out=np.zeros_like(norms), where=norms > 0)
        gram = self.gram * np.outer(scale, scale)
        sum_exprs = ", ".join(f"sum(value * factors[{n}])" for n in range(len(gram)))
        joined = join_lookup(tfidf, self.rows, self.key)
        summed = joined.groupBy(key).agg(F.expr(f"array({sum_exprs}) AS sums"))
        products = F.zip_with(
            "sums", F.lit(scale), lambda total, factor: total * factor
        )
        other = _Factors(summed.select(key, products.alias("products")), key, gram)
        return other, 2 * other.agreement - (gram * other.gram).sum()


def _fit_theme_weights(tfidf: DataFrame, themes: int, tolerance: float) -> DataFrame:
    """Fit movie factors by alternating least squares, starting from random tag factors."""
    random_vector = f"transform(sequence(1, {themes}), n -> xxhash64(tag_key, n) / pow(2, 64) + 0.5)"
    initial = (
        tfidf.select("tag_key").distinct().withColumn("products", F.expr(random_vector))
    )
    tag_factors = _Factors(initial, "tag_key", np.eye(themes))
    prev_explained = -np.inf
    while True:
        movie_factors, explained = tag_factors.opposite(tfidf, "movie_id")
        tag_factors.table.discard()
        if explained - prev_explained <= tolerance * abs(explained):
            return movie_factors.rows
        tag_factors = movie_factors.opposite(tfidf, "tag_key")[0]
        prev_explained = explained
        movie_factors.table.discard()


def _label_themes(tag_counts: DataFrame, weights: DataFrame) -> DataFrame:
    """Label each theme with the tags that have high weight in it and low weight in other themes."""
    scored = (
        join_lookup(tag_counts, weights, "movie_id")
        .groupBy("theme", "tag")
        .agg(F.expr("sum(weight) AS mass"))
        .selectExpr(
            "*", "mass * mass / sum(mass) OVER (PARTITION BY tag) AS typicality"
        )
    )
    label_expr = "array_join(sort_array(collect_list(struct(place, tag))).tag, ' / ')"
    return (
        top_per_group(scored, ["theme"], [F.desc("typicality"), "tag"], TAGS_PER_LABEL)
        .groupBy("theme")
        .agg(F.expr(f"{label_expr} AS theme_label"))
    )
