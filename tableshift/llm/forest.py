"""A forest of random-projection spill trees, built on Spark down to task-sized branches.

A node splits its points at the median of their projections onto a random direction. Points near the
threshold go to both children, so fewer close pairs are separated (Liu et al., "An Investigation of
Practical Approximate Nearest Neighbor Algorithms", 2004).

The upper levels are built a few at a time: each node too large for one task fits its next levels on
a bounded sample, then routes all its points through them. A node small enough for one task is a
branch, from which that task builds many trees. A vector is therefore shuffled once per branch
rather than once per leaf.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log, log1p, sqrt
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit, pmod, sequence, xxhash64
from pyspark.sql.types import ArrayType, FloatType

from tableshift.operators.frames import union_all
from tableshift.operators.joins import join_dimension
from tableshift.sources.scratch import stage

NODE_KEY = ["label", "width", "node"]

_LEVELS_PER_PASS = 6
_MAX_DEPTH = 64
_NUM_DIRECTIONS = 251
# The overlap on each side of a split, as a fraction of the maximum distance between linked points.
_SPILL = 0.25
# A node is not split if this fraction of its pairs are links, or this fraction of its points spill.
_DENSE_FRACTION = 0.05
_SPILL_FRACTION = 0.4
# The number of points sampled to estimate a node's link density.
_PROBE_SIZE = 128


@dataclass(frozen=True)
class _Split:
    """A projection threshold and, for each of the two children, a mask of its points."""

    cut: np.float32
    sides: np.ndarray


@dataclass(frozen=True)
class Forest:
    """Random-projection forest for finding pairs with cosine similarity of at least ``min_cosine``.

    Each label gets enough trees that a pair exactly at that threshold shares a leaf with
    probability ``recall``, assuming the other vectors are isotropic. Spark splits nodes down to
    about ``branch_size`` points, using thresholds fitted on about ``sample_size`` points.
    Individual tasks then split them down to ``leaf_size``.
    """

    min_cosine: float = 0.93
    recall: float = 0.999
    leaf_size: int = 192
    branch_size: int = 8192
    sample_size: int = 1024
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.min_cosine < 1 and 0 < self.recall < 1):
            raise ValueError("min_cosine and recall must lie between 0 and 1")
        if not 2 <= self.leaf_size <= self.branch_size:
            raise ValueError("leaf_size must be from 2 to branch_size")

    @property
    def _distance(self) -> float:
        return sqrt(2 - 2 * self.min_cosine)

    @property
    def _shrinkage(self) -> float:
        """The log of the parent-to-child size ratio."""
        return -log(NormalDist().cdf(_SPILL * self._distance))

    def _trees(self, levels: int) -> int:
        """Return the number of trees needed for a given depth.

        The allowed miss rate is divided between the upper and lower trees.
        """
        if levels <= 0:
            return 1
        normal, overlap = NormalDist(), 2 * _SPILL
        expected_excess = normal.pdf(overlap) - overlap * normal.cdf(-overlap)
        separation_prob = 2 * normal.pdf(0) * self._distance * expected_excess
        return ceil(
            log(1 - sqrt(self.recall)) / log1p(-((1 - separation_prob) ** levels))
        )

    def upper_trees(self, num_points: Column) -> Column:
        """Return the number of upper trees needed to split ``num_points`` points into branches."""
        levels = F.ceil(F.log(num_points / self.branch_size) / self._shrinkage).cast(
            "int"
        )
        trees_by_depth = lit([self._trees(depth) for depth in range(_MAX_DEPTH)])
        return trees_by_depth[greatest(levels, lit(0))]

    def leaves(self, unit_vectors: np.ndarray, branch_id: int) -> Iterator[np.ndarray]:
        """Build the lower trees over a branch's vectors; yield each leaf's sorted row indices."""
        directions = self._directions(unit_vectors.shape[1])
        all_rows = np.arange(len(unit_vectors))
        num_trees = self._trees(
            ceil(log(len(unit_vectors) / self.leaf_size) / self._shrinkage)
        )
        stack = [
            (_child_node_id(np.array([branch_id]), tree), all_rows)
            for tree in range(num_trees)
        ]
        while stack:
            node, members = stack.pop()
            direction = directions[node[0] % _NUM_DIRECTIONS]
            if len(members) > self.leaf_size and (
                split := self._split(unit_vectors[members], direction)
            ):
                stack += [
                    (_child_node_id(node, s), members[split.sides[s]]) for s in (0, 1)
                ]
                continue
            yield members
            if members is all_rows:
                return

    def _split(self, unit_vectors: np.ndarray, direction: np.ndarray) -> _Split | None:
        """Split points at their median projection, or return None if too dense to benefit."""
        projections = unit_vectors @ direction
        sides = self._sides(
            projections, threshold := np.float32(np.median(projections))
        )
        sample = unit_vectors[:: ceil(len(unit_vectors) / _PROBE_SIZE)]
        num_links = np.count_nonzero(sample @ sample.T >= self.min_cosine) - len(sample)
        if (
            num_links > _DENSE_FRACTION * len(sample) ** 2
            or sides.all(axis=0).mean() >= _SPILL_FRACTION
        ):
            return None
        return _Split(threshold, sides)

    def _directions(self, width: int) -> np.ndarray:
        return np.random.default_rng([self.seed % 2**64, width]).normal(
            size=(_NUM_DIRECTIONS, width)
        )

    def fit(self, sample: pa.Table) -> pa.Table:
        """Fit the thresholds of a node's next levels, in heap order; NaN means no split."""
        unit_vectors = normalize_vectors(
            sample.sort_by("id")["vector"].combine_chunks()
        )
        directions = self._directions(unit_vectors.shape[1])
        scaled_branch_size = (
            self.branch_size * len(unit_vectors) / sample["count"][0].as_py()
        )
        thresholds = np.full(2**_LEVELS_PER_PASS, np.nan, np.float32)
        stack = [(1, sample["node"][:1].to_numpy(), np.arange(len(unit_vectors)))]
        while stack:
            heap_idx, node, members = stack.pop()
            if heap_idx >= len(thresholds) or len(members) <= max(
                scaled_branch_size, 2
            ):
                continue
            if split := self._split(
                unit_vectors[members], directions[node[0] % _NUM_DIRECTIONS]
            ):
                thresholds[heap_idx] = split.cut
                for side, mask in enumerate(split.sides):
                    stack.append(
                        (2 * heap_idx + side, _child_node_id(node, side), members[mask])
                    )
        return sample.select(NODE_KEY)[:1].append_column("cuts", pa.array([thresholds]))

    def route(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Route points through the fitted levels of their nodes."""
        for input_batch in batches:
            for width in np.unique(input_batch["width"]).tolist():
                batch = input_batch.filter(input_batch["width"].to_numpy() == width)
                for rows, nodes, is_final in self._walk(batch, self._directions(width)):
                    routed = batch.select(["id", "label", "width"]).take(rows)
                    flags = pa.array(np.full(len(rows), is_final))
                    yield routed.append_column("node", pa.array(nodes)).append_column(
                        "final", flags
                    )

    def _walk(self, batch: pa.RecordBatch, directions: np.ndarray) -> Iterator[tuple]:
        """Yield row indices, the nodes where they stop, and whether those nodes are branches."""
        unit_vectors = normalize_vectors(batch["vector"])
        rows = np.arange(len(batch))
        thresholds = np.full((len(batch), 2**_LEVELS_PER_PASS), np.nan, np.float32)
        is_fitted = batch["cuts"].is_valid().to_numpy(zero_copy_only=False)
        thresholds[is_fitted] = (
            batch["cuts"].flatten().to_numpy().reshape(-1, thresholds.shape[1])
        )
        nodes = batch["node"].to_numpy()
        heap_idx = np.ones(len(batch), int)
        for _ in range(_LEVELS_PER_PASS):
            is_final = np.isnan(thresholds[rows, heap_idx])
            yield rows[is_final], nodes[is_final], True
            rows = rows[~is_final]
            nodes = nodes[~is_final]
            heap_idx = heap_idx[~is_final]
            projections = np.einsum(
                "ij,ij->i", unit_vectors[rows], directions[nodes % _NUM_DIRECTIONS]
            )
            side, selected = np.nonzero(
                self._sides(projections, thresholds[rows, heap_idx])
            )
            rows = rows[selected]
            nodes = _child_node_id(nodes[selected], side)
            heap_idx = 2 * heap_idx[selected] + side
        yield rows, nodes, False

    def _sides(self, projections: np.ndarray, threshold: np.ndarray) -> np.ndarray:
        margin = _SPILL * self._distance
        return np.stack(
            [projections <= threshold + margin, projections >= threshold - margin]
        )


def assign_branches(points: DataFrame, forest: Forest) -> DataFrame:
    """Return an (``id``, ``node``) row for every branch that each point belongs to.

    Points must have a unique ``id``, a ``label``, and a finite, non-zero ``vector`` of dimension
    ``width``. Only points with the same label and width share trees.
    """
    group_sizes = stage(points.groupBy("label", "width").count().filter("count > 1"))
    pending = (
        join_dimension(points, group_sizes, ["label", "width"], "inner")
        .withColumn("tree", explode(sequence(lit(1), forest.upper_trees(col("count")))))
        .withColumn("node", xxhash64(lit(forest.seed), "label", "tree"))
        .select("id", *NODE_KEY)
    )
    finished = []
    is_oversized = col("count") > forest.branch_size
    while not (
        oversized := stage(pending.groupBy(*NODE_KEY).count().filter(is_oversized))
    ).isEmpty():
        finished.append(join_dimension(pending, oversized, NODE_KEY, "left_anti"))
        routed = stage(
            _route_points(
                points, join_dimension(pending, oversized, NODE_KEY, "inner"), forest
            )
        )
        finished.append(routed.filter("final").drop("final"))
        pending = routed.filter("NOT final").drop("final")
    return union_all([*finished, pending]).select("id", "node")


def _route_points(
    points: DataFrame, assignments: DataFrame, forest: Forest
) -> DataFrame:
    vectors = points.select("id", "vector")
    sampled = assignments.filter(
        pmod(xxhash64("id", "node"), "count") < forest.sample_size
    )
    samples_by_node = sampled.join(vectors, "id").groupBy(*NODE_KEY)
    subtree_schema = (
        assignments.select(NODE_KEY)
        .schema.toNullable()
        .add("cuts", ArrayType(FloatType()))
    )
    subtrees = stage(
        samples_by_node.applyInArrow(lambda sample: forest.fit(sample), subtree_schema)
    )
    with_subtrees = join_dimension(
        assignments.drop("count").join(vectors, "id"), subtrees, NODE_KEY
    )
    routed_schema = (
        assignments.select("id", *NODE_KEY).schema.toNullable().add("final", "boolean")
    )
    return with_subtrees.mapInArrow(forest.route, routed_schema)


def normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    """L2-normalize vectors of equal dimension into a float64 matrix, avoiding overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _child_node_id(node: np.ndarray, side: np.ndarray | int) -> np.ndarray:
    """Hash each node and side into a child ID, which also selects the child's direction."""
    hashed = (node + 1 + side) * 0x2545F4914F6CDD1D
    return hashed ^ (hashed.view(np.uint64) >> 29).view(np.int64)
