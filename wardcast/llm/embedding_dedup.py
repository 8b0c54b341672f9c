"""Embedding near-duplicate detection, using binary codes as a prefilter and exact cosine similarity to verify.

1. Exact duplicates are collapsed into one vector with a count.
2. Each vector is quantized to a binary code and assigned to the cell of its nearest random pivot and of every pivot
   within a margin of that one. The number of pivots scales with the size of the label. The probability that two similar
   vectors share no cell is under one in a million at the threshold, and far lower above it.
3. Large cells are split into blocks, and each pair of blocks forms a tile: a unit of work of bounded size.
4. Only the codes are shuffled to the tiles at first, and pairs are pruned by Hamming distance.
5. Full vectors are shuffled only to cells where they still have a candidate match. There, cosine similarities are
   estimated from the codes and their correction factors, and computed exactly only for pairs whose confidence bound
   reaches the threshold.
6. Each tile returns link counts and a spanning forest, so the pairs themselves are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardcast.llm.binary_codes import Quantizer, l2_normalize
from wardcast.llm.components import find_component_roots, with_component_id
from wardcast.llm.expressions import hash128
from wardcast.operators.skew import size_aware_lookup_join, lookup_join
from wardcast.session import checkpoint, task_count

SIMILARITY_THRESHOLD = 0.98
MAX_PIVOTS = 1 << 15

_GROUP_KEY = ["label", "dimensions"]
_CELL_KEY = [*_GROUP_KEY, "cell"]
_TILE_KEY = [*_CELL_KEY, "low_block", "high_block"]
_MAX_BATCH_ELEMENTS = 1 << 21
_MIN_BLOCK_SIZE = 64
# The margin assumes that similarities to random pivots are roughly normally distributed, which fails in fewer dimensions.
_MIN_PIVOT_WIDTH = 64


@dataclass
class SimilaritySearch:
    """Similarity search settings and Arrow UDFs. The size settings only control how the work is partitioned.

    Both bounds are in standard deviations over the algorithm's randomness, so they hold for any data: `cell_deviations`
    covers similar vectors having different nearest pivots, and `code_deviations` covers the cosine estimation error.
    """

    threshold: float = SIMILARITY_THRESHOLD
    cell_deviations: float = 4.5
    code_deviations: float = 6.0
    vectors_per_pivot: int = 128
    block_size: int = 1024
    seed: int = 0
    _quantizers: dict[int, Quantizer] = field(
        default_factory=dict, init=False, repr=False
    )

    def __post_init__(self):
        if not 0 < self.threshold < 1:
            raise ValueError("The threshold is a cosine above 0 and below 1")

    def index(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add each vector's binary `code`, correction `factor` and assigned `cells`."""
        for batch in batches:
            shapes = np.column_stack([batch["dimensions"], batch["pivots"]])
            for dimensions, pivot_count in np.unique(shapes, axis=0).tolist():
                group = batch.filter((shapes == (dimensions, pivot_count)).all(axis=1))
                quantizer = self._quantizer(dimensions)
                unit_vectors = _to_unit_vectors(group["vector"])
                codes, factors = quantizer.encode(quantizer.rotate(unit_vectors))
                new_cols = [
                    pa.array(map(bytes, codes), pa.binary()),
                    pa.array(factors),
                    self._cells(unit_vectors, pivot_count),
                ]
                yield pa.record_batch(
                    [*group.columns, *new_cols],
                    [*group.schema.names, "code", "factor", "cells"],
                )

    def screen(self, tile: pa.Table) -> pa.Table:
        """Return (node, cell) for nodes within the Hamming distance bound of a node they share no earlier cell with."""
        (low, high), codes = _split_tile_blocks(tile), _to_code_matrix(tile)
        quantizer = self._quantizer(tile["dimensions"][0].as_py())
        max_distance = quantizer.most_differing_bits(
            self.threshold, self.code_deviations
        )
        pair_mask = _deduplicate_candidate_pairs(
            tile, quantizer.differing_bits(codes[low], codes[high]) <= max_distance
        )
        return tile.select(["node", "cell"]).filter(
            pair_mask.any(axis=0) | pair_mask.any(axis=1)
        )

    def compare(self, tile: pa.Table) -> pa.Table:
        """Verify the tile's candidate pairs and return each matched node's linked row count and spanning forest root."""
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        unit_vectors = _to_unit_vectors(tile["vector"])
        left, right = self._undecided_pairs(tile, unit_vectors)
        is_match = np.zeros(len(left), bool)
        chunk_size = math.ceil(_MAX_BATCH_ELEMENTS / unit_vectors.shape[1])
        for start in range(0, len(left), chunk_size):
            chunk = slice(start, start + chunk_size)
            is_match[chunk] = (
                np.einsum(
                    "ij,ij->i", unit_vectors[left[chunk]], unit_vectors[right[chunk]]
                )
                >= self.threshold
            )
        left, right = left[is_match], right[is_match]

        link_counts = np.bincount(left, copies[right], len(nodes)) + np.bincount(
            right, copies[left], len(nodes)
        )
        roots = nodes[find_component_roots(len(nodes), left, right)]
        return pa.table(
            {"node": nodes, "root": roots, "n_links": link_counts.astype(np.int64)}
        ).filter(link_counts > 0)

    def _undecided_pairs(
        self, tile: pa.Table, unit_vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return pairs across the tile's two blocks that pass the estimated cosine filter and share no earlier cell."""
        (low, high), quantizer = _split_tile_blocks(tile), self._quantizer(
            unit_vectors.shape[1]
        )
        factors = tile["factor"].to_numpy()[low]
        estimates = quantizer.estimate(
            _to_code_matrix(tile)[low], factors, quantizer.rotate(unit_vectors[high])
        )
        cutoffs = self.threshold - quantizer.error_bound(
            factors, self.threshold, self.code_deviations
        )
        return np.nonzero(
            _deduplicate_candidate_pairs(tile, estimates >= cutoffs[:, None])
        )

    def _cells(self, unit_vectors: np.ndarray, pivot_count: int) -> pa.ListArray:
        """Assign each vector to every pivot whose similarity is within `margin` of its nearest pivot's.

        Two similar vectors share the cell of the pivot nearest their midpoint, which is within the margin for both.
        """
        width = max(unit_vectors.shape[1], _MIN_PIVOT_WIDTH)
        pivots = np.random.default_rng([self.seed, 1]).standard_normal(
            (pivot_count, width), np.float32
        )
        pivots /= np.linalg.norm(pivots, axis=1, keepdims=True)
        margin = self.cell_deviations * math.sqrt((1 - self.threshold) / width)
        cell_lists = []
        for chunk in np.array_split(
            unit_vectors.astype(np.float32),
            math.ceil(len(unit_vectors) * pivot_count / _MAX_BATCH_ELEMENTS),
        ):
            cosines = chunk @ pivots[:, : unit_vectors.shape[1]].T
            rows, cells = np.nonzero(
                cosines >= cosines.max(axis=1, keepdims=True) - margin
            )
            cell_lists.append(
                pa.ListArray.from_arrays(
                    np.searchsorted(rows, range(len(chunk) + 1)), cells.astype(np.int32)
                )
            )
        return pa.concat_arrays(cell_lists)

    def _quantizer(self, dimensions: int) -> Quantizer:
        if dimensions not in self._quantizers:
            self._quantizers = {dimensions: Quantizer(dimensions, self.seed)}
        return self._quantizers[dimensions]


def find_near_duplicates(
    embeddings: DataFrame, search: SimilaritySearch | None = None
) -> DataFrame:
    """Return one row (vec_id, n_links, component_id, kept) per row of `embeddings` (vec_id, embedding, label).

    Two rows are linked if they have the same non-null label and vector dimension, and their double-precision cosine
    similarity reaches the threshold. Null, empty and zero vectors, and vectors with a null or non-finite element, are
    never linked. `component_id` is the smallest id in a row's connected component, and the row with that id is `kept`.

    Duplicate rows are linked like any other identical vectors. Rows with a null id are linked too, but never kept.
    """
    vector = F.col("embedding")
    key = F.when(
        F.col("label").isNotNull() & _is_valid_vector(vector), hash128("label", vector)
    )
    keyed = embeddings.select(
        "vec_id", key.alias("key"), "label", vector.alias("vector")
    )
    distinct = (
        keyed.filter(F.col("key").isNotNull())
        .groupBy("key", "label")
        .agg(
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("copies"),
            F.first("vector").alias("vector"),
        )
    )
    nodes = checkpoint(
        distinct.withColumns(
            {"node": F.monotonically_increasing_id(), "dimensions": F.size("vector")}
        )
    )

    forests = checkpoint(_compare_candidates(nodes, search or SimilaritySearch()))
    degrees = forests.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    nodes_with_degree = nodes.select("node", "key", "first_id", "copies").join(
        degrees, "node", "left"
    )
    components = with_component_id(nodes_with_degree, forests.select("node", "root"))

    joined = lookup_join(keyed.select("vec_id", "key"), components, ["key"], "left")
    component_id = F.coalesce("component_id", "vec_id")
    return joined.select(
        "vec_id",
        (
            F.coalesce("n_links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))
        ).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
    )


def _is_valid_vector(vector: Column) -> Column:
    # Spark orders NaN above infinity, so the comparison rejects NaN too.
    return F.forall(vector, lambda x: F.abs(x) < math.inf) & F.exists(
        vector, lambda x: x != 0
    )


def _compare_candidates(nodes: DataFrame, search: SimilaritySearch) -> DataFrame:
    pivot_count = F.least(
        F.pow(2, F.ceil(F.log2(F.ceil(F.col("count") / search.vectors_per_pivot)))),
        F.lit(MAX_PIVOTS),
    )
    groups = (
        nodes.groupBy(*_GROUP_KEY)
        .count()
        .filter("count > 1")
        .select(*_GROUP_KEY, pivot_count.cast("int").alias("pivots"))
    )
    with_pivot_count = size_aware_lookup_join(
        nodes.drop("key", "first_id"), groups, _GROUP_KEY
    )
    schema = StructType(
        [
            *with_pivot_count.schema,
            *StructType.fromDDL("code binary, factor float, cells array<int>"),
        ]
    )
    indexed = checkpoint(
        with_pivot_count.mapInArrow(search.index, schema).drop("pivots")
    )

    code_tiles = _group_into_tiles(
        indexed.select(*_GROUP_KEY, "node", "code", "cells"), search.block_size
    )
    screened = code_tiles.applyInArrow(
        lambda tile: search.screen(tile), "node long, cell int"
    )
    candidate_cells = screened.groupBy("node").agg(
        F.sort_array(F.collect_set("cell")).alias("cells")
    )
    candidates = checkpoint(
        size_aware_lookup_join(indexed.drop("cells"), candidate_cells, ["node"])
    )
    # The candidates may be few and skewed towards one cluster. Smaller blocks preserve parallelism in that case.
    rows_per_task = max(
        candidates.count() // task_count(nodes.sparkSession), _MIN_BLOCK_SIZE
    )
    vector_tiles = _group_into_tiles(candidates, min(search.block_size, rows_per_task))
    return vector_tiles.applyInArrow(
        lambda tile: search.compare(tile), "node long, root long, n_links long"
    )


def _group_into_tiles(nodes: DataFrame, block_size: int) -> GroupedData:
    """Hash each node to a block in each of its `cells`, then group by pair of blocks within each cell."""
    members = nodes.select("*", F.posexplode("cells").alias("place", "cell"))
    members = members.withColumn(
        "earlier_cells", F.slice("cells", 1, F.col("place"))
    ).drop("cells", "place")
    cell_sizes = members.groupBy(*_CELL_KEY).count().filter("count > 1")
    block_counts = cell_sizes.select(
        *_CELL_KEY, F.ceil(F.col("count") / block_size).alias("blocks")
    )
    tiled = (
        size_aware_lookup_join(members, block_counts, _CELL_KEY)
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {
                "low_block": F.least("block", "partner"),
                "high_block": F.greatest("block", "partner"),
            }
        )
        .drop("blocks", "partner")
    )
    return tiled.repartition(task_count(nodes.sparkSession), *_TILE_KEY).groupBy(
        *_TILE_KEY
    )


def _split_tile_blocks(tile: pa.Table) -> list[np.ndarray]:
    """Return the row indices of the tile's low and high blocks, which may be the same block."""
    return [
        np.flatnonzero(tile["block"].to_numpy() == tile[side][0].as_py())
        for side in ("low_block", "high_block")
    ]


def _deduplicate_candidate_pairs(
    tile: pa.Table, candidate_mask: np.ndarray
) -> np.ndarray:
    """Return a square mask over the tile's rows that marks each candidate pair once.

    `candidate_mask` is indexed by (low block row, high block row). Pairs that share an earlier cell are excluded.
    """
    (low, high), blocks, nodes = (
        _split_tile_blocks(tile),
        tile["block"].to_numpy(),
        tile["node"].to_numpy(),
    )
    pair_mask = np.zeros((len(tile), len(tile)), bool)
    pair_mask[np.ix_(low, high)] = candidate_mask & (
        (blocks[low, None] < blocks[high]) | (nodes[low, None] < nodes[high])
    )

    paired_rows = np.flatnonzero(pair_mask.any(axis=0) | pair_mask.any(axis=1))
    earlier_cells = tile["earlier_cells"].combine_chunks().take(paired_rows)
    cells = earlier_cells.flatten().to_numpy()
    members = paired_rows[pc.list_parent_indices(earlier_cells).to_numpy()]
    order = np.argsort(cells)
    for cell_members in np.split(
        members[order], np.flatnonzero(np.diff(cells[order])) + 1
    ):
        pair_mask[np.ix_(cell_members, cell_members)] = False
    return pair_mask


def _to_code_matrix(tile: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(tile["code"].to_pylist()), np.uint8).reshape(
        len(tile), -1
    )


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return l2_normalize(pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1))
