"""Movie-to-movie transitions as a block sparse matrix, for multi-step graph walks.

Movies are hashed into blocks, and the edges from one block to another form a *tile*. Tiles stay
cached in their partitions. Each step shuffles only per-block vectors with one value per movie.
"""

import math
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.networks import tile_tasks
from reelmart.sources.scratch import ScratchTable, materialize

TRANSITIONS_PER_TILE = 5_000_000
# Below this many transitions per tile, task startup overhead exceeds the compute time.
MIN_TRANSITIONS_PER_TILE = 500_000

# Pickle by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(tile_tasks)


class EdgeMatrix:
    """Sparse matrix of ``source``-to-``target`` counts from roughly ``size`` ``transitions``.

    ``movies`` must be unique on ``movie_id``. ``blocks`` holds the movie ``ids`` of each ``block``,
    and all other per-block arrays follow the same order.
    """

    def __init__(self, transitions: DataFrame, movies: DataFrame, size: int):
        parallelism = transitions.sparkSession.sparkContext.defaultParallelism
        num_tiles = max(
            1,
            size / TRANSITIONS_PER_TILE,
            min(parallelism, size / MIN_TRANSITIONS_PER_TILE),
        )
        self._side = num_blocks = math.ceil(math.sqrt(num_tiles))
        self.blocks = materialize(
            self.by_block(movies.withColumn("block", F.expr(self._block("movie_id"))))
            .groupBy("block")
            .agg(F.expr("collect_list(struct(movie_id)).movie_id AS ids"))
        )
        tile_expr = (
            f"{self._block('source')} * {num_blocks} + {self._block('target')} AS tile"
        )
        edges = transitions.selectExpr(
            tile_expr,
            *[
                f"bigint({endpoint}) AS {endpoint}"
                for endpoint in tile_tasks.EDGE_COLUMNS
            ],
        )
        bundles = edges.mapInArrow(
            tile_tasks.bundle_edges_by_tile, tile_tasks.BUNDLE_SCHEMA
        )
        sources, targets = (
            self._for_tiles(self.blocks, endpoint, "ids", f"'{endpoint}' AS side")
            for endpoint in tile_tasks.EDGE_COLUMNS
        )
        self._stored = ScratchTable(
            self._by_tile(bundles)
            .groupBy("tile")
            .cogroup(self._by_tile(sources.union(targets)).groupBy("tile"))
            .applyInArrow(tile_tasks.assemble_tile, tile_tasks.TILE_SCHEMA)
        )
        self._tiles = self._by_tile(self._stored.rows).persist()
        # Spark knows a cached table's partitioning only after the cache is materialized.
        self._tiles.count()

    def carried(
        self, blocks: DataFrame, vector_expr: str, backward: bool = False
    ) -> DataFrame:
        """Multiply the matrix by a vector and return the resulting ``sums`` for each block.

        ``vector_expr`` is a SQL expression for an array of doubles. Values propagate from source to
        target, or in reverse if ``backward`` is set.
        """
        endpoint = "target" if backward else "source"
        block_vectors = blocks.selectExpr("block", f"{vector_expr} AS offers")
        tile_vectors = self._by_tile(self._for_tiles(block_vectors, endpoint, "offers"))
        block_expr = f"int(tile {'div' if backward else '%'} {self._side}) AS block"
        add_vectors = "(total, part) -> zip_with(total, part, (a, b) -> a + b)"
        partial_sums = (
            self._tiles.join(tile_vectors.hint("shuffle_hash"), "tile")
            .mapInArrow(
                partial(tile_tasks.multiply_tiles, backward=backward),
                tile_tasks.TILE_SUMS_SCHEMA,
            )
            .selectExpr(block_expr, "sums")
        )
        return (
            self.by_block(partial_sums)
            .groupBy("block")
            .agg(F.expr("collect_list(sums) AS parts"))
            .selectExpr(
                "block",
                f"reduce(slice(parts, 2, size(parts)), parts[0], {add_vectors}) AS sums",
            )
        )

    def by_block(self, blocks: DataFrame) -> DataFrame:
        """Put each block in its own partition, so joins with :meth:`carried` avoid a shuffle."""
        return blocks.repartitionById(self._side, "block")

    def discard(self) -> None:
        """Unpersist the tiles and discard their scratch table."""
        self._tiles.unpersist()
        self._stored.discard()

    def _block(self, movie_col: str) -> str:
        return f"int(pmod(xxhash64(bigint({movie_col})), {self._side}))"

    def _for_tiles(self, blocks: DataFrame, endpoint: str, *columns: str) -> DataFrame:
        """Replicate each block's columns to every ``tile`` whose ``endpoint`` is in that block."""
        row, column = ("block", "other") if endpoint == "source" else ("other", "block")
        replicated = blocks.selectExpr(
            "*", f"explode(sequence(0, {self._side - 1})) AS other"
        )
        return replicated.selectExpr(
            f"{row} * {self._side} + {column} AS tile", *columns
        )

    def _by_tile(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self._side**2, "tile")
