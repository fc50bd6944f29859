"""Find near-duplicate strings without an all-pairs comparison."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, struct, xxhash64

from tableshift.functions.text import jaccard, trigrams
from tableshift.operators.frames import (
    repartition_across_cores,
    evaluate_once,
    union_all,
)
from tableshift.operators.joins import tiled_join, with_group_size
from tableshift.sources.scratch import stage

MAX_BUCKET_SIZE = 32
MIN_THRESHOLD = 0.7

_SHORT_PATTERN_LENGTH = 31

# (bands per key, MinHashes per band) at each LSH level. A pair with similarity 0.7 collides at the
# first level with probability 0.998, and still with 0.92 if all its buckets are oversized and split
# down to the last level. More similar pairs collide more often.
_LSH_LEVELS = ((36, 5), (3, 3), (3, 3), (3, 3), (3, 3))


def build_one_edit_edges(keys: DataFrame) -> DataFrame:
    """Build edges that connect keys at edit distance one, from rows of (node, distinct key).

    Each key is expanded into patterns with a wildcard replacing each character or inserted at each
    position. Two keys differ by one insertion, deletion or substitution if and only if they share
    a pattern. A pattern matches at most one key per letter of the alphabet, and each of those is
    linked only to the lowest node.
    """
    remainder = "CAST(overlay(key PLACING '' FROM hole + 1 FOR covered) AS binary)"
    # Long keys produce many patterns, so hash them to reduce the shuffle size.
    pattern = f"if(length(key) - covered <= {_SHORT_PATTERN_LENGTH}, {remainder}, unhex(sha2({remainder}, 256)))"
    patterns = (
        repartition_across_cores(keys.toDF("node", "key"), "node")
        .withColumn("hole", expr("explode(sequence(0, length(key)))"))
        .withColumn("covered", expr("explode(array(0, 1))"))
        .filter("hole + covered <= length(key)")
        .selectExpr("node", "hole", f"{pattern} AS rest")
    )
    min_node = F.min("node").over(Window.partitionBy("rest", "hole"))
    return patterns.select("node", min_node.alias("neighbour")).filter(
        "node != neighbour"
    )


def find_similar_pairs(
    keys: DataFrame, threshold: float, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Find pairs of distinct keys with a trigram Jaccard ``similarity`` of at least ``threshold``.

    Only keys that share a MinHash bucket are compared, so a few pairs may be missed, but every
    returned similarity is exact. Buckets larger than ``max_bucket_size`` are split by further
    MinHashes, using several bands so that true pairs still share a sub-bucket (after Christiani
    and Pagh, "Set Similarity Search Beyond MinHash", 2017). Buckets that remain oversized at the
    last level consist of near-duplicates and are compared with a tiled join across many tasks.
    """
    if threshold < MIN_THRESHOLD:
        raise ValueError(
            f"below a similarity of {MIN_THRESHOLD}, too many pairs are missed"
        )
    members = _assign_lsh_buckets(_add_trigram_signature(keys), max_bucket_size)
    sides = [members.selectExpr("bucket", f"outline AS {side}") for side in "ab"]
    # A bit that is set in only one mask implies a trigram that only one key has.
    max_unshared_trigrams = (
        f"ceil((a.grams + b.grams) * {(1 - threshold) / (1 + threshold)}D)"
    )
    prefilter = (
        f"a.key < b.key AND bit_count(a.mask ^ b.mask) <= {max_unshared_trigrams}"
    )
    bucket_pairs = tiled_join(*sides, "bucket").filter(prefilter)
    candidates = bucket_pairs.selectExpr("a.key AS key_a", "b.key AS key_b").distinct()
    similarity = evaluate_once(jaccard(trigrams("key_a"), trigrams("key_b")))
    return candidates.withColumn("similarity", similarity).filter(
        col("similarity") >= threshold
    )


def _add_trigram_signature(keys: DataFrame) -> DataFrame:
    """Return each ``key`` that has trigrams, with their count (``grams``) and a 64-bit ``mask``."""
    eligible_keys = repartition_across_cores(
        keys.toDF("key").filter("length(key) >= 3"), "key"
    )
    return eligible_keys.withColumn("listed", trigrams("key")).selectExpr(
        "key",
        "size(listed) AS grams",
        "aggregate(listed, 0L, (mask, gram) -> mask | shiftleft(1L, hash(gram))) AS mask",
    )


def _assign_lsh_buckets(signatures: DataFrame, max_bucket_size: int) -> DataFrame:
    """Return the ``bucket`` and signature (``outline``) of each member of a candidate bucket."""
    pending = signatures.withColumn("bucket", lit(0))
    finalized = []
    for depth, (num_bands, hashes_per_band) in enumerate(_LSH_LEVELS, start=1):
        sub_buckets = stage(_split_buckets(pending, num_bands, hashes_per_band))
        members = stage(
            with_group_size(sub_buckets, "bucket", "size", spread="key").filter(
                "size > 1"
            )
        )
        oversized = members.filter(col("size") > max_bucket_size).drop("size")
        if depth == len(_LSH_LEVELS) or oversized.isEmpty():
            finalized.append(members)
            break
        finalized.append(members.filter(col("size") <= max_bucket_size))
        pending = repartition_across_cores(oversized, "key")
    return union_all(finalized).select(
        "bucket", struct(*signatures.columns).alias("outline")
    )


def _split_buckets(
    members: DataFrame, num_bands: int, hashes_per_band: int
) -> DataFrame:
    """Assign each key to ``num_bands`` sub-buckets, each keyed by ``hashes_per_band`` MinHashes."""

    def band_hash_sql(band: int) -> str:
        salts = range(band * hashes_per_band, (band + 1) * hashes_per_band)
        return (
            f"xxhash64({', '.join(f'min(xxhash64(seed ^ {salt}L))' for salt in salts)})"
        )

    exploded = members.withColumn("gram", explode(trigrams("key")))
    seeded = exploded.withColumn("seed", xxhash64("gram", "bucket"))
    # The input is already partitioned by the key's hash, so grouping by it too avoids a shuffle.
    band_hashes = seeded.groupBy(xxhash64("key"), *members.columns).agg(
        expr(f"array({', '.join(map(band_hash_sql, range(num_bands)))}) AS parts")
    )
    return band_hashes.withColumn("bucket", explode("parts")).select(*members.columns)
