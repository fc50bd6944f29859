"""Near-duplicate detection using SimHash fingerprints and an inverted index of their bytes.

Fingerprints within Hamming distance d differ in at most d of their 8 bytes, so they share at least
8 - d. The index maps each (position, byte) to a posting list of fingerprints. A pair collides once
per list that contains both, and its Hamming distance is only computed if it reaches that minimum.

Each posting list covers about 1/256 of the corpus, so Spark first partitions the lists by prefix
filtering. The first k bytes shared by a near-duplicate pair lie within the first d + k positions.
Each combination of k such (position, byte) values defines a cell, and a task indexes the remaining
later positions of its cells. There are no false negatives for any k.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    isnull,
    lit,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from tableshift.llm.batches import (
    map_text_slices,
    sizes_to_parent_indices,
    concat_ranges,
    split_by_size,
    split_words,
)
from tableshift.llm.groups import assign_tiles, row_digest
from tableshift.operators.components import label_clusters, union_edges
from tableshift.operators.joins import join_dimension, stage_for_size_estimate
from tableshift.sources.scratch import stage

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BLOCK_ROWS = 8192

_SEED = 42
_FINGERPRINT_BYTES = 8
_ITEMS_PER_BATCH = 2**18
_PAIRS_PER_BATCH = 2**20


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text column as a signed long.

    A bit is set if it is set in the XXH64 hash of more than half of the text's shingles. Only ASCII
    letters are lowercased. Text shorter than a shingle is treated as a single shingle; null text
    or text with no words gives 0.
    """
    return map_text_slices(
        partial(_compute_fingerprints, width=shingle_words), text, "bigint"
    )


def find_near_duplicates(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``key``, its ``fingerprint`` and the ``component_id`` of its cluster.

    The component ID is the lowest key reachable through fingerprints at most ``max_distance`` bits
    apart; it is null only if every key in the cluster is null. Null and empty texts form one
    cluster, texts are never truncated, and duplicate rows are preserved. Empty input gives empty
    output.
    """
    fingerprints_df = docs.select(
        col(key).alias("id"), simhash(text, shingle_words).alias("fingerprint")
    )
    clustered_df = stage(_assign_clusters(stage(fingerprints_df), max_distance))
    cluster_stats_df = clustered_df.groupBy("group").agg(
        F.min("id").alias("first"), count("*").alias("size")
    )
    labelled_df = join_dimension(
        clustered_df,
        stage_for_size_estimate(cluster_stats_df.filter("size > 1").drop("size")),
        "group",
    )
    component_id = coalesce("first", "id").alias("component_id")
    return labelled_df.select(col("id").alias(key), "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per ``find_near_duplicates`` cluster.

    The row with the lowest key is kept, with nulls sorted last. Exact duplicates are also removed.
    """
    composite_id = struct(
        isnull(key).alias("unnamed"),
        col(key).alias("key"),
        xxhash64(text).alias("text"),
    ).alias("id")
    fingerprints_df = stage(
        docs.select(composite_id, simhash(text, shingle_words).alias("fingerprint"))
    )
    canonical_ids_df = (
        _assign_clusters(fingerprints_df, max_distance)
        .groupBy("group")
        .agg(F.min("id").alias("id"))
    )
    # Use the same flat key for the window and the join so the texts are shuffled only once.
    join_key = to_json("id").alias("name")
    keyed_df = docs.select(
        composite_id, row_digest(docs).alias("digest"), struct("*").alias("row")
    )
    row_num = row_number().over(Window.partitionBy("name").orderBy("digest"))
    deduplicated_df = (
        keyed_df.select(join_key, "digest", "row")
        .withColumn("copy", row_num)
        .filter("copy = 1")
    )
    return deduplicated_df.join(canonical_ids_df.select(join_key), "name").select(
        "row.*"
    )


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, max_distance: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return edges whose connected components are the clusters of distinct ``fingerprint`` values.

    The prefix is extended until the average cell is well below ``block_rows``, and any cell that is
    still larger is tiled. Each tile emits a spanning forest rather than all of its matching pairs.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            f"max_distance must be from 0 to {_FINGERPRINT_BYTES - 1}, not {max_distance}"
        )
    min_shared_bytes, row_count, prefix_len = (
        _FINGERPRINT_BYTES - max_distance,
        fingerprints_df.count(),
        1,
    )
    while row_count / 256**prefix_len > block_rows / 8:
        prefix_len += 1
    prefix_len = min(prefix_len, min_shared_bytes - 1)
    cell_keys = [
        struct(
            lit(sum(1 << position for position in prefix_positions)).alias("positions"),
            col("fingerprint")
            .bitwiseAND(sum(255 << 8 * position for position in prefix_positions))
            .alias("bytes"),
        )
        for prefix_positions in combinations(
            range(max_distance + prefix_len), prefix_len
        )
    ]
    postings_df = fingerprints_df.select("fingerprint", inline(array(*cell_keys)))
    index_df = (
        assign_tiles(postings_df, ["positions", "bytes"], "fingerprint", block_rows)
        .groupBy("positions", "bytes", "tile")
        .agg(collect_list("fingerprint").alias("prints"))
        .filter("size(prints) > 1")
    )

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span in split_by_size(
                batch["prints"].value_lengths().to_numpy(),
                _ITEMS_PER_BATCH // _FINGERPRINT_BYTES,
            ):
                yield _verify_candidate_pairs(
                    batch[span], min_shared_bytes - prefix_len, max_distance
                )

    return index_df.select("positions", "prints").mapInArrow(
        generate_edges, "one bigint, other bigint"
    )


def _assign_clusters(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    edges_df = find_near_duplicate_edges(
        stage(fingerprints_df.select("fingerprint").distinct()), max_distance
    )
    return label_clusters(fingerprints_df, "fingerprint", edges_df, "group")


def _compute_fingerprints(texts: pa.Array, width: int) -> pa.Array:
    words, offsets = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(offsets)
    shingle_counts = np.where(
        word_counts < width, word_counts > 0, word_counts - width + 1
    )
    shingle_starts = concat_ranges(offsets[:-1], shingle_counts)
    doc_indices = sizes_to_parent_indices(shingle_counts)
    bit_counts = np.zeros((len(texts), 64))
    for start in range(0, len(shingle_starts), _ITEMS_PER_BATCH):
        word_idx, doc_idx = (
            values[start : start + _ITEMS_PER_BATCH]
            for values in (shingle_starts, doc_indices)
        )
        doc_ends = offsets[doc_idx + 1]
        tokens = [
            words.take(pa.array(word_idx + i, mask=word_idx + i >= doc_ends))
            for i in range(width)
        ]
        shingles = pc.binary_join_element_wise(
            *tokens, pa.scalar(" ", words.type), null_handling="skip"
        )
        encoded = shingles.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, encoded, repeat(_SEED)), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        batch_docs, doc_starts = np.unique(doc_idx, return_index=True)
        bit_counts[batch_docs] += [
            doc_bits.sum(axis=0, dtype=np.int32)
            for doc_bits in np.split(bits, doc_starts[1:])
        ]
    majority_bits = np.packbits(
        2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little"
    )
    return pa.array(majority_bits.view("<i8").ravel())


def _verify_candidate_pairs(
    cells: pa.RecordBatch, min_collisions: int, max_distance: int
) -> pa.RecordBatch:
    fingerprints = cells["prints"].flatten().to_numpy().astype("<i8")
    cell_indices = sizes_to_parent_indices(cells["prints"].value_lengths().to_numpy())
    is_after_prefix = (
        cells["positions"].to_numpy()[cell_indices, None]
        >> np.arange(_FINGERPRINT_BYTES)
        == 0
    )
    roots = np.arange(len(fingerprints))
    for left, right, collisions in _count_collisions(
        fingerprints.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES),
        cell_indices,
        is_after_prefix,
    ):
        left = left[collisions >= min_collisions]
        right = right[collisions >= min_collisions]
        is_match = (
            np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
            <= max_distance
        )
        roots = union_edges(roots, left[is_match], right[is_match])
    non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
    return pa.record_batch(
        {"one": fingerprints[non_roots], "other": fingerprints[roots[non_roots]]}
    )


def _count_collisions(
    byte_values: np.ndarray, cell_indices: np.ndarray, is_indexed: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield row pairs that share a (cell, position, byte) posting list, with collision counts."""
    row_idx, position = np.nonzero(is_indexed)
    posting_keys = (
        cell_indices[row_idx] * _FINGERPRINT_BYTES + position
    ) * 256 + byte_values[row_idx, position]
    sort_order = np.argsort(posting_keys, kind="stable")
    postings = row_idx[sort_order]
    candidate_starts = np.argsort(sort_order) + 1
    candidate_counts = (
        np.searchsorted(posting_keys[sort_order], posting_keys, "right")
        - candidate_starts
    )
    for span in split_by_size(
        np.bincount(row_idx, candidate_counts).astype(np.int64), _PAIRS_PER_BATCH
    ):
        batch_slice = slice(*np.searchsorted(row_idx, [span.start, span.stop]))
        candidates = postings[
            concat_ranges(candidate_starts[batch_slice], candidate_counts[batch_slice])
        ]
        pairs = np.unique_counts(
            np.repeat(row_idx[batch_slice], candidate_counts[batch_slice])
            * len(cell_indices)
            + candidates
        )
        yield *np.divmod(pairs.values, len(cell_indices)), pairs.counts
