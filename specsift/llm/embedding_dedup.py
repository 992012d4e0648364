"""Find near-duplicate embeddings with a subspace pigeonhole join, which has no false negatives.

Identical vectors are deduplicated first. The distinct vectors are range-joined per cell in each
block of :mod:`specsift.llm.subspaces`, and candidate pairs are verified on the full vectors. A pair
is counted only in the first block that finds it, so pairs never need to be materialized and
deduplicated. Oversized cells are split into tiles, and each tile emits one count and one link per
vector, regardless of its density.

A grid replicates each vector to at least one cell per block. If tiling a whole label needs less
replication, the label skips the grid and each of its tiles runs the range joins for all blocks.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    exists,
    explode,
    forall,
    isnotnull,
    isnull,
    lit,
    log2,
    pmod,
    sha2,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from specsift.llm.linking import (
    TILE_KEYS,
    split_into_tiles,
    merge_roots,
    with_component_min,
)
from specsift.llm.subspaces import Subspaces
from specsift.operators import skew
from specsift.sources.storage import ScratchTable, write_scratch_table

# Target rows per cell, which sets each label's grid resolution. Larger cells are split into tiles.
CELL_ROWS = 4096
# Sample one in this many vectors to estimate cell sizes for tiling. This does not affect results.
SIZING_STRIDE = 16
# Sentinel id for the single cell of a label without a grid.
_ALL_BLOCKS = -1
_VECTOR_SPACE_KEYS = ("label", "dims")
_CELL_KEYS = (*_VECTOR_SPACE_KEYS, "population", "cell")


def find_similar_vectors(
    embeddings: DataFrame, min_cosine: float = 0.98, block_dims: int = 8
) -> DataFrame:
    """Link rows within a ``label`` whose ``embedding`` similarity is at least ``min_cosine``.

    Cosine similarity is computed in double precision. Returns one row per input row: ``vec_id``,
    ``n_links`` (the number of other rows directly linked), ``component_id`` (the smallest id in the
    connected component, including its own) and ``kept`` (whether the two ids are equal).

    A row has no links if its label is null, or its vector is null, empty or zero, or has a null or
    non-finite element. Vectors of different lengths never link. Duplicate rows link to each other
    and get the same result. Null ids link normally but are ignored when choosing the component id.
    Other columns are ignored, and empty input produces empty output.
    """
    if not -1 <= min_cosine <= 1 or block_dims < 1:
        raise ValueError("min_cosine must be between -1 and 1, and block_dims positive")
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        isnotnull("label") & is_finite & exists("embedding", lambda value: value != 0)
    )
    digest = unhex(sha2(struct("label", "embedding").cast("string"), 224))
    node = when(is_valid, digest).alias("node")
    dims = size("embedding").alias("dims")
    metadata = ScratchTable(embeddings.select("vec_id", "label", dims, node))
    members = metadata.rows.filter(isnotnull("node"))
    vectors = embeddings.filter(is_valid).select(
        "label", dims, digest.alias("node"), "embedding"
    )
    links = _find_links(vectors, members, _RangeJoin(min_cosine, block_dims, CELL_ROWS))

    members = members.select("vec_id", "node")
    partial_counts = links.rows.select("node", "links").union(
        members.select("node", lit(1))
    )
    link_counts = partial_counts.groupBy("node").agg(
        (F.sum("links") - 1).alias("n_links")
    )
    invalid = metadata.rows.filter(isnull("node")).selectExpr(
        "node", "vec_id", "0L AS n_links"
    )
    with_counts = write_scratch_table(
        skew.skew_aware_lookup(members, link_counts, ["node"]).unionByName(invalid)
    )
    components = with_component_min(
        with_counts.filter(isnotnull("node")), links.rows, "vec_id"
    )
    metadata.release()
    links.release()
    invalid = with_counts.filter(isnull("node")).withColumn("smallest", col("vec_id"))
    return components.unionByName(invalid).selectExpr(
        "vec_id", "n_links", "smallest AS component_id", "vec_id <=> smallest AS kept"
    )


@dataclass(frozen=True)
class _RangeJoin:
    """Executor-side steps of the range join: cell assignment and per-tile linking."""

    min_cosine: float
    block_dims: int
    cell_rows: int
    _built: dict = field(default_factory=dict)

    def place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Append a ``cells`` column listing the cells each vector is assigned to."""
        for batch in batches:
            grid_keys = np.column_stack([batch["dims"], batch["population"]])
            for key in np.unique(grid_keys, axis=0):
                group = batch.filter((grid_keys == key).all(axis=1))
                yield group.append_column(
                    "cells", self._cells(group["embedding"], *key.tolist())
                )

    def link(self, tile: pa.Table) -> pa.Table:
        """Return each linked ``node`` in a tile, its ``links`` count and its root as ``other``."""
        tile_info = {
            name: tile[name][0].as_py()
            for name in ("dims", "population", "cell", *TILE_KEYS)
        }
        space = self._subspaces(tile_info["dims"], tile_info["population"])
        vectors = _to_scaled_matrix(tile["embedding"].combine_chunks())
        copies = tile["copies"].to_numpy()
        high_mask = (
            None
            if tile_info["low_part"] == tile_info["high_part"]
            else tile["high"].to_numpy()
        )
        link_counts = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        cells = (
            range(len(space.blocks))
            if tile_info["cell"] == _ALL_BLOCKS
            else [tile_info["cell"]]
        )
        for left, right in self._verified_pairs(space, cells, vectors, high_mask):
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            merge_roots(roots, left, right)
        edges = pa.table(
            {
                "node": tile["node"],
                "other": tile["node"].take(roots),
                "links": link_counts,
            }
        )
        return edges.filter(link_counts > 0)

    def _cells(self, vectors: pa.ListArray, dims: int, population: int) -> pa.ListArray:
        if not population:
            return pa.repeat([_ALL_BLOCKS], len(vectors))
        space = self._subspaces(dims, population)
        points = space.rotate(_to_scaled_matrix(vectors))
        assignments = (
            space.nearby_cells(points, block) for block in range(len(space.blocks))
        )
        cells, vector_indices = map(np.concatenate, zip(*assignments))
        offsets = pa.array(
            np.append(0, np.bincount(vector_indices).cumsum()), pa.int32()
        )
        return pa.ListArray.from_arrays(
            offsets, cells[vector_indices.argsort(kind="stable")]
        )

    def _verified_pairs(
        self,
        space: Subspaces,
        cells: Iterable[int],
        vectors: np.ndarray,
        high_mask: np.ndarray | None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        points = space.rotate(vectors)
        norms = np.linalg.norm(vectors, axis=1)
        sweeps = (
            (cell, space.sweep(points, high_mask, space.block_of(cell)))
            for cell in cells
        )
        for cell, rows, columns in (
            (cell, *strip) for cell, sweep in sweeps for strip in sweep
        ):
            block = space.block_of(cell)
            pair_mask = space.within_budget(points, rows, columns, block)
            if high_mask is None:
                pair_mask = np.triu(pair_mask, 1)
            if not pair_mask.any():
                continue
            row_mask = pair_mask.any(axis=1)
            col_mask = pair_mask.any(axis=0)
            rows = rows[row_mask]
            columns = columns[col_mask]
            pair_mask = pair_mask[row_mask][:, col_mask]
            cosines = (
                vectors[rows]
                @ vectors[columns].T
                / np.outer(norms[rows], norms[columns])
            )
            pair_mask &= cosines >= self.min_cosine
            for prev_block in range(block):
                pair_mask &= ~space.within_budget(points, rows, columns, prev_block)
            row_indices, col_indices = np.nonzero(pair_mask)
            left = rows[row_indices]
            right = columns[col_indices]
            in_cell = space.midpoint_cells(points, left, right, block) == cell
            yield left[in_cell], right[in_cell]

    def _subspaces(self, dims: int, population: int) -> Subspaces:
        if (dims, population) not in self._built:
            settings = (self.min_cosine, self.block_dims, self.cell_rows)
            self._built[dims, population] = Subspaces(dims, population, *settings)
        return self._built[dims, population]


def _find_links(
    vectors: DataFrame, members: DataFrame, join: _RangeJoin
) -> ScratchTable:
    """Compute the links in every tile. ``members`` has the ``vectors`` rows without embeddings."""
    sizes = members.groupBy(
        xxhash64(*_VECTOR_SPACE_KEYS).alias("space"), "dims"
    ).count()
    large_labels = sizes.filter(
        col("count") > join.cell_rows * ceil(col("dims") / join.block_dims)
    )
    # Round up to a power of two so that labels of similar size reuse the same grid.
    population = F.pow(2, ceil(log2("count"))).cast("bigint").alias("population")
    grid_labels = ScratchTable(
        large_labels.select("space", "dims", population), labels=count("*")
    )

    sample = vectors.filter(pmod(xxhash64("embedding"), lit(SIZING_STRIDE)) == 0)
    estimated_count = (count("*") * SIZING_STRIDE).alias("count")
    cell_sizes = (
        _assign_cells(sample, grid_labels, join)
        .groupBy(*_CELL_KEYS)
        .agg(estimated_count)
    )
    tiles = split_into_tiles(
        _assign_cells(vectors, grid_labels, join),
        _CELL_KEYS,
        "node",
        cell_sizes,
        join.cell_rows,
    )
    tile_links = tiles.groupBy(*_CELL_KEYS, *TILE_KEYS).applyInArrow(
        lambda tile: join.link(tile), "node binary, other binary, links bigint"
    )
    links = ScratchTable(tile_links)
    grid_labels.release()
    return links


def _assign_cells(
    vectors: DataFrame, grid_labels: ScratchTable, join: _RangeJoin
) -> DataFrame:
    """Return one row per distinct vector and ``cell``. Labels with no grid get ``population`` 0."""
    distinct = vectors.groupBy(*vectors.columns).agg(count("*").alias("copies"))
    distinct = distinct.withColumn("space", xxhash64(*_VECTOR_SPACE_KEYS))
    join_keys = ["space", "dims"]
    if 24 * grid_labels.totals["labels"] <= skew.BROADCAST_BYTES:
        joined = distinct.join(broadcast(grid_labels.rows), join_keys, "left")
    else:
        joined = skew.skew_aware_lookup(
            distinct, grid_labels.rows, join_keys, "left", salt_by=["node"]
        )
    joined = joined.fillna(0, ["population"]).drop("space")
    output_schema = joined.withColumn("cells", lit(None).cast("array<bigint>")).schema
    with_cells = joined.mapInArrow(join.place, output_schema)
    return with_cells.withColumn("cell", explode("cells")).drop("cells")


def _to_scaled_matrix(embeddings: pa.ListArray) -> np.ndarray:
    """Stack equal-length vectors as rows, scaled by powers of two so squaring cannot overflow."""
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)
