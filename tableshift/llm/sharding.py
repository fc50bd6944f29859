"""A uniform shuffle into shards of exact sizes, in built-in functions only.

The rows are split into source parts, and a matrix of how many each part sends to each shard is
drawn from the multivariate hypergeometric distribution. Each part is permuted and cut by its row
of the matrix, the pieces are exchanged, and each shard is permuted again. Every order of the rows
is then equally likely (Gustedt, "Randomized Permutations in a Coarse Grained Parallel
Environment", 2003).

Parts and permutations come from seeded hashes, not from the physical layout, so a repeated task or
a different cluster gives the same result. Parts and shards are permuted in lanes: each row draws a
lane, and the lanes are sorted apart from each other and counted off one after the other.
"""

from math import isqrt

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from tableshift.llm.constants import constant_array, binary_search_floor
from tableshift.llm.groups import is_skewed, number_in_groups, row_digest
from tableshift.sources.scratch import stage

MATRIX_CELLS = 2**20


def shuffle_into_shards(
    rows: DataFrame, shards: int, *, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add a random ``shard``, and a random ``slot`` in it that counts from 0 without gaps.

    Shard sizes are at most one apart, the larger ones first. Every row is placed once, whatever
    its columns hold, repeated rows and null keys too. No rows give no rows. A lane has about the
    square root of all rows, so no task holds a part or a shard. The keys are read twice beforehand,
    so the rows must be repeatable.

    If so many rows share a key that they crowd a lane, all rows are first stored under serial
    numbers, which tell them apart. Only then does the order depend on the input's layout.
    """
    if not 0 < shards <= MATRIX_CELLS:
        raise ValueError(f"shards must be from 1 to {MATRIX_CELLS}, not {shards}")
    total = rows.count()
    lanes = isqrt(total) + 1
    named = rows.select(
        xxhash64(lit(seed), key).alias("name"),
        row_digest(rows).alias("digest"),
        struct("*").alias("row"),
    )
    sources, sizes = _in_lanes(named, lanes)
    if is_skewed(sizes.max(), lanes):
        serial = xxhash64("name", monotonically_increasing_id())
        sources, sizes = _in_lanes(stage(named.withColumn("name", serial)), lanes)
    parts = np.array_split(sizes, min(lanes, MATRIX_CELLS // shards))
    part_sizes = np.array([part.sum() for part in parts])
    shard_sizes = total // shards + (np.arange(shards) < total % shards)
    matrix = sample_communication_matrix(
        part_sizes, shard_sizes, np.random.default_rng(seed % 2**64)
    )
    cell_starts = matrix.cumsum() - matrix.ravel()

    # A row's place counts through the permuted parts, and so through the cells of the matrix.
    rank = row_number().over(Window.partitionBy("lane").orderBy("name", "digest"))
    place = get(constant_array(sizes.cumsum() - sizes), "lane") + rank - 1
    chance = xxhash64(lit(seed), lit("slot"), "place")
    target = [
        (binary_search_floor(cell_starts, col("place")) % shards).alias("group"),
        pmod(chance, isqrt(total // shards) + 1).alias("lane"),
    ]
    sent = sources.select("row", place.alias("place")).select("*", *target)
    lane_sizes = rows.sparkSession.range(total).toDF("place").groupBy(*target).count()
    placed = number_in_groups(sent, lane_sizes, [chance, col("place")])
    row = col("row").withField("shard", col("group")).withField("slot", col("number"))
    return placed.select(row.alias("row")).select("row.*")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard to a new path. Each file is in the order of its slots."""
    sharded.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )


def sample_communication_matrix(
    part_sizes: np.ndarray, shard_sizes: np.ndarray, random: np.random.Generator
) -> np.ndarray:
    """How many rows each part sends to each shard under a uniformly random permutation."""
    if part_sizes.sum() != shard_sizes.sum():
        raise ValueError(
            f"{part_sizes.sum()} rows do not fill {shard_sizes.sum()} slots"
        )
    free = shard_sizes.copy()
    matrix = np.zeros((len(part_sizes), len(free)), np.int64)
    for sent, size in zip(matrix, part_sizes, strict=True):
        sent += _sample_hypergeometric(free, size, random)
        free -= sent
    return matrix


def _in_lanes(named: DataFrame, lanes: int) -> tuple[DataFrame, np.ndarray]:
    """The rows with the ``lane`` that their ``name`` draws, and the size of each lane."""
    laned = named.withColumn("lane", pmod(xxhash64("name"), lanes).cast("int"))
    counted = dict(laned.groupBy("lane").count().collect())
    return laned, np.array([counted.get(lane, 0) for lane in range(lanes)])


def _sample_hypergeometric(
    stock: np.ndarray, wanted: int, random: np.random.Generator
) -> np.ndarray:
    """Draw items of several kinds without replacement; NumPy's own sampler stops at a billion.

    Coins are tossed to add what is lacking or to put back what is too much, until the number is
    right. Every toss treats all items alike, so every subset of that size is equally likely.
    """
    drawn = np.zeros_like(stock)
    while lacking := wanted - drawn.sum():
        pool = stock - drawn if lacking > 0 else drawn
        drawn = drawn + np.sign(lacking) * random.binomial(
            pool, abs(lacking) / pool.sum()
        )
    return drawn
