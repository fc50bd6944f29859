"""Utilities for processing groups of rows that may be far too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from tableshift.operators.joins import join_dimension, stage_for_size_estimate

_BATCH_SIZE_CONFIG = "spark.sql.parquet.columnarReaderBatchSize"
_LONG_ROWS_PER_BATCH = 64


def assign_tiles(
    rows: DataFrame, group_cols: Sequence[str], id_col: str, block_rows: int
) -> DataFrame:
    """Split groups into tiles, so that each pair of members is compared in exactly one ``tile``.

    A large group is hash-partitioned on ``id_col`` into blocks of about ``block_rows``. A tile is
    either one block, whose rows have ``side`` 0, or two blocks, with sides -1 and 1.
    """
    block_counts = rows.groupBy(*group_cols).agg(
        ceil(count("*") / block_rows).alias("_blocks")
    )
    joined = join_dimension(
        rows,
        stage_for_size_estimate(block_counts.filter("_blocks > 1")),
        group_cols,
        spread=id_col,
    )
    num_blocks = coalesce("_blocks", lit(1))
    block_pairs = joined.select(
        *rows.columns,
        pmod(xxhash64(id_col), num_blocks).alias("_own"),
        explode(sequence(lit(0), num_blocks - 1)).alias("_other"),
    )
    return block_pairs.select(
        *rows.columns,
        expr("shiftleft(least(_own, _other), 32) + greatest(_own, _other) AS tile"),
        expr("CAST(sign(_own - _other) AS tinyint) AS side"),
    )


def number_in_groups(
    rows: DataFrame, lane_sizes: DataFrame, order: Sequence[Column]
) -> DataFrame:
    """Add a zero-based row ``number`` within each ``group``, ordered by ``lane``, then ``order``.

    A lane is a sub-partition of a group, and ``lane_sizes`` holds the row ``count`` per group and
    lane. Tasks sort individual lanes, never a whole group.
    """
    group_window = Window.partitionBy("group").orderBy("lane")
    lane_offset = (F.sum("count").over(group_window) - col("count")).alias("_earlier")
    with_offsets = rows.join(
        lane_sizes.select("group", "lane", lane_offset), ["group", "lane"]
    )
    lane_row_number = row_number().over(
        Window.partitionBy("group", "lane").orderBy(*order)
    )
    return with_offsets.withColumn(
        "number", col("_earlier") + lane_row_number - 1
    ).drop("_earlier")


def number_in_place(
    rows: DataFrame, lane_sizes: DataFrame, order: Sequence[Column]
) -> DataFrame:
    """Like ``number_in_groups``, but for large rows: only keys and row numbers are shuffled.

    Each number is sent back to its row's partition and position, and zipped with the row there. A
    join would either shuffle the rows or broadcast a number per row. The input is read twice, so it
    must be staged, and it must not be empty. Rows round-trip through Java objects, which preserve
    numbers and bytes exactly, but not invalid strings or all dates.
    """
    spark = rows.sparkSession

    def to_dataframe(java_rdd, encoder) -> DataFrame:
        return DataFrame(
            spark._jsparkSession.createDataset(java_rdd.rdd(), encoder).toDF(), spark
        )

    # Both passes share one RDD, since two scans may split the files differently.
    source_rdd = _scan_in_small_batches(rows)
    encoder = rows._jdf.encoder()
    with_positions = to_dataframe(source_rdd, encoder).withColumns(
        {"_partition": spark_partition_id(), "_position": monotonically_increasing_id()}
    )
    row_numbers = (
        number_in_groups(with_positions, lane_sizes, [*order, col("_position")])
        .repartitionById(source_rdd.getNumPartitions(), "_partition")
        .sortWithinPartitions("_position")
        .select("number")
    )
    tuple_encoder = spark._jvm.org.apache.spark.sql.Encoders.tuple(
        encoder, row_numbers._jdf.encoder()
    )
    return to_dataframe(
        source_rdd.zip(row_numbers._jdf.javaRDD()), tuple_encoder
    ).select("_1.*", "_2.number")


def is_skewed(lane_size: Column | int, num_lanes: Column | int) -> Column | bool:
    """Return whether a lane is larger than uniform hashing can explain.

    Assumes the expected lane size equals the number of lanes. Only rows with the same hash, such as
    duplicates, can push a lane past this threshold.
    """
    return lane_size > 2 * num_lanes + 64


def row_digest(rows: DataFrame) -> Column:
    """Hash the whole row, as a final sort key that breaks ties consistently across task retries."""
    hash_inputs = []
    for name, dtype in rows.dtypes:
        column = col(f"`{name.replace('`', '``')}`")
        is_unhashable = "map<" in dtype or "variant" in dtype
        hash_inputs.append(to_json(struct(column)) if is_unhashable else column)
    return xxhash64(*hash_inputs)


def _scan_in_small_batches(rows: DataFrame):
    """Return staged rows as a Java RDD that decodes a few rows per batch instead of thousands."""
    conf = rows.sparkSession.conf
    original_batch_size = conf.get(_BATCH_SIZE_CONFIG)
    conf.set(_BATCH_SIZE_CONFIG, min(int(original_batch_size), _LONG_ROWS_PER_BATCH))
    try:
        return rows._jdf.javaRDD()
    finally:
        conf.set(_BATCH_SIZE_CONFIG, original_batch_size)
