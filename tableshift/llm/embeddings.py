"""Near-duplicate vector detection using a random-projection forest and connected components."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    expr,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tableshift.llm.forest import NODE_KEY, Forest, assign_branches, normalize_vectors
from tableshift.llm.groups import assign_tiles
from tableshift.operators.components import connected_components, union_edges
from tableshift.operators.joins import join_dimension
from tableshift.sources.scratch import stage

# A tile stores one byte per pair, so it uses at most about 100 MB.
BLOCK_ROWS = 10_000

_ROWS_PER_BATCH = 256
_IS_REPEATED = "size(branches) > 1"
_IS_USABLE = """
    label IS NOT NULL AND id IS NOT NULL
    AND forall(vector, x -> abs(CAST(x AS double)) < double('Infinity'))
    AND exists(vector, x -> x != 0)
"""


def find_near_duplicate_vectors(
    rows: DataFrame,
    forest: Forest = Forest(),
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str | None = "label",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster near duplicates; return ``key``, ``n_links``, ``component_id`` and ``kept`` per row.

    Rows with the same label are linked if they share a leaf and their double-precision cosine
    similarity is at least ``forest.min_cosine``. A component's ID is its lowest key, and only that
    key is kept. With ``label=None``, all rows are compared.

    A link found in any branch connects its rows and is counted once. Points in multiple branches
    are counted in a second pass, against all such points in the same branch and component.

    Identical vectors are deduplicated into one weighted point. A branch that cannot be split is
    tiled, and each tile emits link counts and a spanning forest, so a large cluster of near
    duplicates is never materialized as pairs.

    A row has no links if its key or label is null, or if its vector is null, empty, zero, or has a
    null or non-finite element. Vectors of different dimensions are never linked. Rows that share a
    key each have their own links, and those with any links belong to one component. Duplicate rows
    are linked like any other identical vectors. Empty input produces empty output.
    """
    input_df = rows.select(
        col(key).alias("id"),
        (col(label) if label else lit(0)).alias("label"),
        col(vector).alias("vector"),
    )
    content_hash = when(expr(_IS_USABLE), _digest("label", "vector")).alias("content")
    input_df = input_df.select("*", content_hash)
    # The content hash distinguishes different vectors that share a key.
    point_id = struct(F.min("id").alias("key"), col("content")[0].alias("content"))
    points = stage(
        input_df.filter("content IS NOT NULL")
        .groupBy("content", "label", "vector")
        .agg(point_id.alias("id"), count("*").alias("weight"))
        .withColumn("width", size("vector"))
    )
    branch_ids = sort_array(collect_set("node")).alias("branches")
    branches = stage(assign_branches(points, forest).groupBy("id").agg(branch_ids))
    matches = stage(_compare_in_leaves(points.join(branches, "id"), forest, block_rows))
    roots = connected_components(matches.select("id.key", "root")).toDF("key", "root")
    counts = matches.drop("root")
    multi_branch = branches.filter(_IS_REPEATED)
    if not multi_branch.isEmpty():
        linked = stage(
            multi_branch.join(matches, "id", "left_semi")
            .withColumn("key", col("id.key"))
            .join(roots, "key", "left")
            .selectExpr("id", "branches", "nvl(root, key) AS root")
        )
        counts = counts.union(
            _count_in_components(points.join(linked, "id"), forest, block_rows)
        )
    link_totals = counts.groupBy("id").agg(F.sum("links").alias("links"))
    results = (
        points.join(link_totals, "id", "left")
        .withColumn("key", col("id.key"))
        .join(roots, "key", "left")
        .selectExpr(
            "content", "nvl(links, 0) + weight - 1 AS links", "nvl(root, key) AS root"
        )
    )
    joined = join_dimension(
        input_df.select("id", "content"), stage(results.filter("links > 0")), "content"
    )
    return joined.select(
        col("id").alias(key),
        expr("nvl(links, 0) AS n_links"),
        expr("nvl(root, id) AS component_id"),
        expr("nvl(root, id) <=> id AS kept"),
    )


def _digest(*columns: str) -> Column:
    """Return a 128-bit hash of the columns, used as a join key to avoid shuffling the vector."""
    return array(*(xxhash64(lit(seed), *columns) for seed in range(2)))


def _compare_in_leaves(points: DataFrame, forest: Forest, block_rows: int) -> DataFrame:
    tiles = _group_by_branch_tile(points, block_rows, f"{_IS_REPEATED} AS repeated")
    schema = points.selectExpr(
        "id", "weight AS links", "id.key AS root"
    ).schema.toNullable()
    return tiles.applyInArrow(lambda tile: _compare_tile(tile, forest), schema)


def _count_in_components(
    points: DataFrame, forest: Forest, block_rows: int
) -> DataFrame:
    tiles = _group_by_branch_tile(
        points, block_rows, "root", "slice(branches, 1, place) AS earlier"
    )
    schema = points.selectExpr("id", "weight AS links").schema.toNullable()
    return tiles.applyInArrow(
        lambda tile: _count_tile_links(tile, forest.min_cosine), schema
    )


def _group_by_branch_tile(
    points: DataFrame, block_rows: int, *extra_exprs: str
) -> GroupedData:
    """Explode points over their ``branches`` and group them by branch and tile.

    ``extra_exprs`` may reference ``place``, the branch's index in ``branches``.
    """
    exploded = points.selectExpr("*", "posexplode(branches) AS (place, node)")
    members = exploded.selectExpr(*NODE_KEY, "id", "weight", "vector", *extra_exprs)
    return assign_tiles(members, NODE_KEY, "id", block_rows).groupBy(*NODE_KEY, "tile")


def _compare_tile(tile: pa.Table, forest: Forest) -> pa.Table:
    """Return the weighted link count and local component root of each linked point in the tile.

    Two ``repeated`` points may also share other branches, so links between them are left for
    ``_count_tile_links`` to count.
    """
    tile = tile.sort_by([("side", "ascending"), ("id", "ascending")])
    unit_vectors = normalize_vectors(tile["vector"].combine_chunks())
    pairs = _TilePairs(tile["side"].to_numpy())
    for leaf in forest.leaves(unit_vectors, tile["node"][0].as_py()):
        pairs.link(leaf, unit_vectors, forest.min_cosine)
    ids = tile["id"]
    linked = pairs.linked_rows()
    roots = np.arange(len(unit_vectors))
    for src, dst in pairs:
        roots = union_edges(roots, src, dst)
    pairs.forget(linked[tile["repeated"].to_numpy()[linked]])
    return pa.table(
        {
            "id": ids.take(linked),
            "links": pairs.weigh(tile["weight"].to_numpy())[linked],
            "root": pc.struct_field(ids, "key").take(roots[linked]),
        }
    )


def _count_tile_links(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return each point's weighted link count in the tile, skipping pairs from an earlier branch.

    Points with the same ``root`` are compared exhaustively, so a link is always found in the first
    branch that its pair shares.
    """
    tile = tile.sort_by([("side", "ascending"), ("id", "ascending")])
    unit_vectors = normalize_vectors(tile["vector"].combine_chunks())
    pairs = _TilePairs(tile["side"].to_numpy())
    roots = tile["root"].combine_chunks().dictionary_encode().indices.to_numpy()
    for component in _group_rows_by_key(np.arange(len(unit_vectors)), roots):
        pairs.link(component, unit_vectors, min_cosine)
    for branch_rows in _group_rows_by_branch(
        tile["earlier"].combine_chunks(), pairs.linked_rows()
    ):
        pairs.forget(branch_rows)
    link_counts = pairs.weigh(tile["weight"].to_numpy())
    return pa.table({"id": tile["id"], "links": link_counts}).filter(link_counts > 0)


class _TilePairs:
    """Adjacency matrix between a tile's two sides.

    Rows must be sorted by side. Rows with side 0 belong to both sides.
    """

    def __init__(self, side: np.ndarray):
        self._left_end = np.count_nonzero(side <= 0)
        self._right_start = np.count_nonzero(side < 0)
        self._linked = np.zeros((self._left_end, len(side) - self._right_start), bool)

    def link(
        self, rows: np.ndarray, unit_vectors: np.ndarray, min_cosine: float
    ) -> None:
        """Link the pairs among ``rows`` whose cosine similarity is at least ``min_cosine``."""
        left, right = self._sides(rows)
        targets = unit_vectors[right + self._right_start].T
        for batch in _iter_batches(left):
            src, dst = np.divmod(
                np.flatnonzero(unit_vectors[batch] @ targets >= min_cosine), len(right)
            )
            self._linked[batch[src], right[dst]] = True

    def forget(self, rows: np.ndarray) -> None:
        """Remove all links among ``rows``."""
        self._linked[np.ix_(*self._sides(rows))] = False

    def linked_rows(self) -> np.ndarray:
        """Return the indices of rows linked to at least one other row."""
        if not self._right_start:
            np.fill_diagonal(self._linked, False)
        left, right = (np.flatnonzero(self._linked.any(axis=axis)) for axis in (1, 0))
        return np.union1d(left, right + self._right_start)

    def weigh(self, weights: np.ndarray) -> np.ndarray:
        """Return the total weight of each row's neighbors."""
        totals = np.zeros(len(weights))
        for src, dst in self:
            totals += np.bincount(src, weights[dst], len(weights))
            totals += np.bincount(dst, weights[src], len(weights))
        return totals.astype(np.int64)

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield every link once, in batches of (lower, higher) row indices."""
        for batch in _iter_batches(np.flatnonzero(self._linked.any(axis=1))):
            src, dst = np.divmod(
                np.flatnonzero(self._linked[batch]), self._linked.shape[1]
            )
            src, dst = batch[src], dst + self._right_start
            yield src[src < dst], dst[src < dst]

    def _sides(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            rows[rows < self._left_end],
            rows[rows >= self._right_start] - self._right_start,
        )


def _iter_batches(rows: np.ndarray) -> Iterator[np.ndarray]:
    return (
        rows[start : start + _ROWS_PER_BATCH]
        for start in range(0, len(rows), _ROWS_PER_BATCH)
    )


def _group_rows_by_branch(branches: pa.ListArray, rows: np.ndarray) -> list[np.ndarray]:
    """Group row indices by each branch they belong to, dropping single-row groups."""
    row_branches = branches.take(rows)
    return _group_rows_by_key(
        rows[pc.list_parent_indices(row_branches).to_numpy()],
        row_branches.flatten().to_numpy(),
    )


def _group_rows_by_key(rows: np.ndarray, keys: np.ndarray) -> list[np.ndarray]:
    """Group row indices by key, dropping single-row groups."""
    order = np.argsort(keys)
    groups = np.split(rows[order], np.unique(keys[order], return_index=True)[1])
    return [group for group in groups if len(group) > 1]
