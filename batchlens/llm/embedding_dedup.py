"""Near-duplicate embedding detection using collision-counting LSH (Huang et al., 2015).

For two unit vectors at distance d, the difference between their random projections is normally
distributed with standard deviation d. Two vectors collide on a projection if one falls within a
window centred on the other. Similar pairs collide on most projections and dissimilar pairs on few,
so only pairs that reach a minimum collision count are verified. That count is derived from the
binomial distribution for the target recall.

To distribute the search, sign bits from additional projections hash each label's vectors into
*cells* (LSH buckets) of roughly constant size, using as many hash *tables* as the recall requires.
The cost grows as about n^1.2 at a threshold of 0.93. Cells skewed by near-duplicates are split into
tiles that together cover every pair in the cell. Tables are searched in small batches, so disk
usage does not grow with the number of tables.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    exists,
    explode,
    first,
    forall,
    greatest,
    least,
    lit,
    log2,
    md5,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from batchlens.functions.columns import is_finite
from batchlens.llm.arrays import to_list_array, flatten_to_numpy
from batchlens.llm.components import connected_components, merge_roots
from batchlens.llm.tables import materialize_and_release
from batchlens.runtime import (
    broadcast_if_small,
    materialize,
    repartition_by_keys,
    task_count,
)

_CELL_KEY = ["family", "table", "cell"]
_TILE_KEY = [*_CELL_KEY, "low", "high"]
_TILE_RESULT_SCHEMA = "node binary, links long, root binary"
_VERIFY_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class CollisionSearchConfig:
    """LSH search settings. A pair exactly at ``threshold`` is found with probability >= ``recall``.

    Recall is much higher for more similar pairs. ``cell_rows`` is the target cell size; a task holds
    at most about four times that many vectors. ``tables_at_once`` is the number of copies of the
    vectors shuffled per pass. Higher values use fewer passes and more disk, with the same result.
    """

    threshold: float = 0.93
    recall: float = 0.9999
    projections: int = 48
    cell_rows: int = 1024
    seed: int = 0
    tables_at_once: int = 2

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must lie strictly between 0 and 1")
        if self.tables_at_once < 1:
            raise ValueError("tables_at_once must be positive")

    @property
    def radius(self) -> float:
        """Euclidean distance between two unit vectors at the cosine similarity threshold."""
        return math.sqrt(2 - 2 * self.threshold)

    @property
    def half_window(self) -> float:
        """Window half-width that best separates pairs at the threshold from orthogonal pairs."""
        squared_ratio = 2 / self.radius**2
        return math.sqrt(2 * math.log(squared_ratio) / (squared_ratio - 1))

    @property
    def min_collisions(self) -> int:
        """Highest collision cutoff with a false negative rate of at most ``(1 - recall) / 2``."""
        p = math.erf(self.half_window / self.radius / math.sqrt(2))
        trials = self.projections
        pmf = [
            math.comb(trials, k) * p**k * (1 - p) ** (trials - k) for k in range(trials)
        ]
        return int(np.searchsorted(np.cumsum(pmf), (1 - self.recall) / 2, side="right"))

    def tables_for(self, num_bits: int) -> int:
        """Return the table count that limits the bucketing miss rate to ``(1 - recall) / 2``."""
        same_cell_prob = (1 - math.acos(self.threshold) / math.pi) ** num_bits
        return math.ceil(math.log((1 - self.recall) / 2) / math.log1p(-same_cell_prob))

    def directions(self, dimensions: int, count: int, stream_id: int) -> np.ndarray:
        return np.random.default_rng([self.seed, stream_id]).standard_normal(
            (dimensions, count)
        )

    def cells(self, unit_vectors: np.ndarray, num_bits: int, table: int) -> np.ndarray:
        """Return each unit vector's cell id in the given hash table."""
        sign_bits = (
            unit_vectors @ self.directions(unit_vectors.shape[1], num_bits, 1 + table)
            > 0
        )
        return sign_bits @ (1 << np.arange(num_bits))


def find_embedding_groups(
    embeddings: DataFrame, config: CollisionSearchConfig | None = None
) -> DataFrame:
    """Group near-duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per row.

    Two rows are linked if they have the same non-null ``label``, the same ``embedding`` dimension,
    and a cosine similarity (in double precision) of at least the threshold. Null, empty and zero
    vectors, and vectors with null or non-finite elements, are never linked. ``n_links`` is the number
    of other rows linked directly, ``component_id`` is the minimum id in the connected component, and
    ``kept`` marks the row with that id.

    Duplicate rows are linked to each other. Rows with a null id are linked normally but never kept.
    Exact duplicates are searched once, and pairs are counted within each task rather than emitted.
    """
    config = config or CollisionSearchConfig()
    vector = col("embedding")
    is_valid = forall(vector, lambda x: coalesce(is_finite(x), lit(False)))
    is_valid &= exists(vector, lambda x: x != 0) & col("label").isNotNull()
    rows = embeddings.select(
        "vec_id",
        "embedding",
        _hash_columns(col("label"), size(vector)).alias("family"),
        when(is_valid, _hash_columns(col("label"), vector)).alias("node"),
    )
    points = materialize_and_release(
        rows.where(col("node").isNotNull())
        .groupBy("family", "node")
        .agg(
            first("embedding").alias("embedding"),
            F.count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
        )
    )
    pass_results = reduce(DataFrame.union, _run_search_passes(points, config))
    matches = pass_results.coalesce(task_count(points.sparkSession))

    components = connected_components(matches.select("node", "root").toDF("a", "b"))
    degrees = matches.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = points.join(degrees, "node", "left").join(components, "node", "left")
    nodes = nodes.select(
        "node",
        "first_id",
        (col("copies") - 1 + zeroifnull("links")).alias("n_links"),
        coalesce("component", "node").alias("component"),
    )
    min_ids = materialize(
        nodes.groupBy("component").agg(F.min("first_id").alias("smallest_id"))
    )
    # Salt null join keys with an id hash to avoid skew. It is too short to match an MD5 digest.
    join_key = coalesce("node", unhex(F.hex(xxhash64("vec_id")))).alias("node")
    component_id = coalesce("smallest_id", "vec_id")
    return (
        rows.select("vec_id", join_key)
        .join(nodes.join(min_ids, "component"), "node", "left")
        .select(
            "vec_id",
            zeroifnull("n_links").alias("n_links"),
            component_id.alias("component_id"),
            coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
        )
    )


def _hash_columns(*columns: Column) -> Column:
    return unhex(md5(to_json(struct(*columns))))


def _run_search_passes(
    points: DataFrame, config: CollisionSearchConfig
) -> Iterator[DataFrame]:
    """Yield the matches from each pass, releasing its shuffle data before the next pass starts."""
    num_bits = greatest(ceil(log2(F.count("*") / config.cell_rows)), lit(1)).alias(
        "signs"
    )
    bits_by_family = materialize(points.groupBy("family").agg(num_bits))
    tables = range(
        config.tables_for(bits_by_family.agg(F.max("signs")).first()[0] or 1)
    )
    points = points.drop("first_id").join(broadcast_if_small(bits_by_family), "family")

    num_chunks = ceil(F.count("*") / (2 * config.cell_rows)).alias("chunks")
    chunk_counts = (
        _assign_cells(points, tables, config).groupBy(*_CELL_KEY).agg(num_chunks)
    )
    skewed_cells = broadcast_if_small(chunk_counts.where(col("chunks") > 1))
    for start in tables[:: config.tables_at_once]:
        entries = _assign_cells(
            points, tables[start : start + config.tables_at_once], config
        )
        tiles = repartition_by_keys(
            _assign_tiles(entries, skewed_cells), *_TILE_KEY
        ).groupBy(*_TILE_KEY)
        matches = tiles.applyInArrow(
            lambda tile: _search_tile(tile, config), _TILE_RESULT_SCHEMA
        )
        yield materialize_and_release(matches)


def _assign_cells(
    points: DataFrame, tables: range, config: CollisionSearchConfig
) -> DataFrame:
    """Explode each point into a ``table``, ``cell`` row for each of ``tables`` its family needs."""

    @arrow_udf("array<long>")
    def compute_cells(vectors: pa.Array, bit_counts: pa.Array) -> pa.Array:
        return _compute_cell_ids(vectors, bit_counts.to_numpy(), tables, config)

    cells = posexplode(compute_cells("embedding", "signs")).alias("table", "cell")
    return points.select("*", cells).withColumn("table", col("table") + tables.start)


def _assign_tiles(entries: DataFrame, crowded: DataFrame) -> DataFrame:
    """Replicate each entry to its tiles. A tile compares chunks ``low`` and ``high`` of a cell."""
    num_chunks = coalesce("chunks", lit(1))
    return (
        entries.join(crowded, _CELL_KEY, "left")
        .withColumn("chunk", pmod(xxhash64("node"), num_chunks))
        .withColumn("other", explode(sequence(lit(0), num_chunks - 1)))
        .withColumns(
            {"low": least("chunk", "other"), "high": greatest("chunk", "other")}
        )
        .drop("chunks", "other")
    )


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = flatten_to_numpy(vectors).astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compute_cell_ids(
    vectors: pa.Array,
    bit_counts: np.ndarray,
    tables: range,
    config: CollisionSearchConfig,
) -> pa.Array:
    shapes = np.column_stack([pc.list_value_length(vectors).to_numpy(), bit_counts])
    cell_arrays, row_indices = [], []
    for dimensions, num_bits in np.unique(shapes, axis=0).tolist():
        indices = np.flatnonzero((shapes == (dimensions, num_bits)).all(axis=1))
        unit_vectors = _normalize_vectors(vectors.take(indices))
        required_tables = range(
            tables.start, min(tables.stop, config.tables_for(num_bits))
        )
        cells = np.array(
            [config.cells(unit_vectors, num_bits, table) for table in required_tables],
            np.int64,
        )
        cell_arrays.append(
            to_list_array(
                cells.T.ravel(), np.arange(len(indices) + 1) * len(required_tables)
            )
        )
        row_indices.append(indices)
    return pa.concat_arrays(cell_arrays).take(np.argsort(np.concatenate(row_indices)))


def count_collisions(
    queries: np.ndarray, points: np.ndarray, half_window: float
) -> np.ndarray:
    """Count the projections (columns) on which each query-point pair is within ``half_window``."""
    rank_type = np.min_scalar_type(len(points))
    counts = np.zeros((len(queries), len(points)), np.min_scalar_type(points.shape[1]))
    ranks = np.empty(len(points), rank_type)
    for centres, projection in zip(queries.T, points.T):
        order = np.argsort(projection)
        ranks[order] = np.arange(len(points))
        start = np.searchsorted(projection[order], centres - half_window).astype(
            rank_type
        )
        end = np.searchsorted(
            projection[order], centres + half_window, side="right"
        ).astype(rank_type)
        # Unsigned subtraction wraps ranks before the window to large values, which excludes them.
        counts += ranks - start[:, None] < (end - start)[:, None]
    return counts


def _search_tile(tile: pa.Table, config: CollisionSearchConfig) -> pa.Table:
    """Return the linked row count and local union-find root for each linked point in the tile."""
    num_bits, table, low, high = (
        tile[name][0].as_py() for name in ("signs", "table", "low", "high")
    )
    unit_vectors = _normalize_vectors(tile["embedding"])
    copies = tile["copies"].to_numpy()
    queries, points = (
        np.flatnonzero(tile["chunk"].to_numpy() == chunk) for chunk in (low, high)
    )
    projections = unit_vectors @ config.directions(
        unit_vectors.shape[1], config.projections, 0
    )
    collisions = count_collisions(
        projections[queries], projections[points], config.half_window
    )
    is_candidate = collisions >= config.min_collisions
    left, right = np.nonzero(np.triu(is_candidate, 1) if low == high else is_candidate)
    left, right = queries[left], points[right]
    # To avoid double counting, keep a pair only in the first table where it shares a cell.
    for earlier_table in range(table):
        if not len(left):
            break
        cells = config.cells(unit_vectors, num_bits, earlier_table)
        is_new = cells[left] != cells[right]
        left, right = left[is_new], right[is_new]

    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    batch_size = max(1, _VERIFY_BATCH_SIZE // unit_vectors.shape[1])
    for start in range(0, len(left), batch_size):
        a = left[start : start + batch_size]
        b = right[start : start + batch_size]
        is_match = (
            np.einsum("ij,ij->i", unit_vectors[a], unit_vectors[b]) >= config.threshold
        )
        a, b = a[is_match], b[is_match]
        np.add.at(link_counts, a, copies[b])
        np.add.at(link_counts, b, copies[a])
        merge_roots(roots, a, b)
    linked_indices = np.flatnonzero(link_counts)
    nodes = tile["node"]
    return pa.table(
        {"node": nodes, "links": link_counts, "root": nodes.take(roots)}
    ).take(linked_indices)
