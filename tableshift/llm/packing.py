"""Pack tokenized documents into as few training sequences as possible, avoiding unnecessary splits."""

from collections.abc import Sequence
from math import isqrt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)

from tableshift.llm.configurations import Layout, plan_sequences
from tableshift.llm.constants import constant_array, binary_search_floor
from tableshift.llm.groups import (
    is_skewed,
    number_in_groups,
    number_in_place,
    row_digest,
)
from tableshift.sources.scratch import stage

SEQUENCE_CAPACITY = 4096

_ID_BYTES = 4


def split_into_pieces(
    docs: DataFrame,
    ids: Column,
    end_id: int,
    *,
    key: str = "doc_id",
    capacity: int = SEQUENCE_CAPACITY,
) -> DataFrame:
    """Append ``end_id`` to each document, and split it only if it exceeds ``capacity``.

    ``ids`` is a binary column of little-endian 32-bit integers. Null is treated as empty, and an
    empty document yields one piece of length 1. Each output row has the ``key``, the ``piece``
    index, its ``start`` offset in the document, its ``length`` and its ``ids``. Every piece except
    a document's last is full.
    """
    end_token = lit(end_id.to_bytes(_ID_BYTES, "little"))
    terminated_ids = concat(coalesce(ids, lit(b"")), end_token)
    tokens_df = docs.select(col(key).alias("id"), terminated_ids.alias("all"))
    last_piece = expr(f"(length(`all`) DIV {_ID_BYTES} - 1) DIV {capacity}").cast("int")
    piece_bytes = capacity * _ID_BYTES
    pieces = tokens_df.withColumn(
        "piece", explode(F.sequence(lit(0), last_piece))
    ).withColumn("ids", substring("all", col("piece") * piece_bytes + 1, piece_bytes))
    return pieces.select(
        col("id").alias(key),
        "piece",
        (col("piece").cast("bigint") * capacity).alias("start"),
        expr(f"length(ids) DIV {_ID_BYTES} AS length"),
        "ids",
    )


def pack_pieces(
    pieces: DataFrame, *, length: str = "length", capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within it, leaving no gaps.

    Only the length histogram is collected to the driver. The packing plan built from it assigns a
    slot to the nth piece of each length, so a piece only needs its row number within its length
    group. Each group is salted into about sqrt(count) buckets (``lane``) for numbering. The salt is
    a hash of the row's content, falling back to materialized row ids if duplicate rows cause skew.
    Pieces with only binary and integer columns, as ``split_into_pieces`` produces for an integer
    key, are not shuffled: only their keys and row numbers are.

    Every row is placed exactly once, including duplicates and rows with nulls in other columns.
    Empty input produces empty output. Rows with a null or zero length take no space and get null
    in both columns. Negative lengths and lengths above ``capacity`` are rejected.
    """
    piece_length = coalesce(length, lit(0)).cast("int").alias("group")
    row_id = monotonically_increasing_id().alias("serial")
    rows = stage(
        pieces.select(
            piece_length,
            row_id,
            row_digest(pieces).alias("digest"),
            struct("*").alias("row"),
        )
    )
    histogram = dict(rows.groupBy("group").count().take(capacity + 2))
    layouts = plan_sequences(
        {size: count for size, count in histogram.items() if size}, capacity
    )
    counts = np.array([histogram.get(size, 0) for size in range(capacity + 1)])
    num_buckets = get(constant_array([isqrt(count) + 1 for count in counts]), "group")
    salted_df, bucket_sizes_df = _in_lanes(rows, pmod("digest", num_buckets))
    if not bucket_sizes_df.filter(is_skewed(col("count"), num_buckets)).isEmpty():
        salted_df, bucket_sizes_df = _in_lanes(
            rows, pmod(xxhash64("serial"), num_buckets)
        )
    number_rows = (
        number_in_place
        if histogram and _is_bytes_and_integers(pieces)
        else number_in_groups
    )
    numbered_df = number_rows(salted_df, bucket_sizes_df, [col("digest")])

    # Pieces and slot runs are both numbered in ascending order of length, so their indices align.
    num_shorter = get(constant_array(counts.cumsum() - counts - counts[0]), "group")
    run_starts, *run_fields = _slot_runs(layouts)
    located_df = numbered_df.withColumn(
        "number", col("number") + num_shorter
    ).withColumn(
        "run", when(col("group") > 0, binary_search_floor(run_starts, col("number")))
    )
    start, sequence, offset, per_seq = (
        get(constant_array(arr), "run") for arr in (run_starts, *run_fields)
    )
    slot = col("number") - start
    row = (
        col("row")
        .withField("sequence_id", sequence + call_function("div", slot, per_seq))
        .withField("offset", offset + slot % per_seq * col("group"))
    )
    return located_df.select(row.alias("row")).select("row.*")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and its pieces' start ``offsets``."""
    pieces = array_sort(collect_list(struct("offset", "ids")))
    ids = aggregate(pieces["ids"], lit(b""), lambda acc, piece: concat(acc, piece))
    return packed_df.groupBy("sequence_id").agg(
        ids.alias("ids"), pieces["offset"].alias("offsets")
    )


def _is_bytes_and_integers(pieces: DataFrame) -> bool:
    """Check for a binary payload to keep out of the shuffle, and no types that a zip could alter."""
    return {dtype for _, dtype in pieces.dtypes} - {"int", "bigint"} == {"binary"}


def _in_lanes(rows: DataFrame, salt: Column) -> tuple[DataFrame, DataFrame]:
    """Return the rows with ``salt`` added as ``lane``, and the row ``count`` per group and lane."""
    salted_df = rows.withColumn("lane", salt)
    return salted_df, stage(salted_df.groupBy("group", "lane").count())


def _slot_runs(layouts: Sequence[Layout]) -> tuple[np.ndarray, ...]:
    """Return the first slot, sequence and offset, and slots per sequence, for each length and layout."""
    runs, sequence = [], 0
    for layout, num_sequences in layouts:
        offset = 0
        for length, per_seq in layout.items():
            runs.append((length, sequence, offset, per_seq, per_seq * num_sequences))
            offset += length * per_seq
        sequence += num_sequences
    _, sequences, offsets, per_seq, slot_counts = (
        np.array(sorted(runs), np.int64).reshape(-1, 5).T
    )
    return slot_counts.cumsum() - slot_counts, sequences, offsets, per_seq
