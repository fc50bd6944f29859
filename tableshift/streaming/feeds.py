"""Streaming reads of Parquet feeds, and deduplication of redelivered records."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tableshift.operators.frames import union_all
from tableshift.operators.joins import fits_broadcast
from tableshift.sources.files import Folder
from tableshift.sources.scan import Database, export_file_name, scan_table
from tableshift.sources.spec import TableSpec, enforce_schema
from tableshift.sources.store import Store

# Process a backlog in about this many batches, so an interruption loses only part of the work.
BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000


def open_feed(
    store: Store, feed_dir: str, spec: TableSpec, *, follow: bool = False
) -> DataFrame:
    """Open a feed as a streaming DataFrame with its declared schema.

    A directory of files is read in place. A single-file feed would form just one batch, so it is
    first split, once and in arrival order, into smaller files that are saved in the store.
    """
    spark, name = store.spark, export_file_name(spec)
    folder = Database(spark, feed_dir).holder(spec).root
    if folder.is_file(name):
        folder, name = store.root, _split_feed_into_files(store, folder, spec)
    elif folder.size(name):
        enforce_schema(spark.read.parquet(folder / name), spec)
    files_per_batch = MAX_FILES_PER_BATCH
    if not follow:
        file_count = folder.count(f"{name}/[!_.]*")
        files_per_batch = min(
            files_per_batch, max(1, (file_count + 1) // BACKLOG_BATCHES)
        )
    reader = spark.readStream.schema(spec.ddl).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder / name)


def deduplicate_batch(
    batch: DataFrame, written_dfs: Sequence[DataFrame], seq_col: str, *scope_cols: str
) -> DataFrame:
    """Return the batch's distinct rows whose key is not in any of ``written_dfs``.

    The key is ``scope_cols`` plus ``seq_col``. The written tables serve as the deduplication state,
    so duplicates are caught however late they arrive and no state accumulates on the executors.
    Sequence numbers increase over time, so filtering on the batch's range prunes most files.
    """
    distinct_df = batch.distinct()
    if not written_dfs:
        return distinct_df
    key_cols = [*scope_cols, seq_col]
    min_seq, max_seq = batch.agg(F.min(seq_col), F.max(seq_col)).first()
    seen_keys = union_all(df.select(*key_cols) for df in written_dfs)
    seen_keys = seen_keys.filter(col(seq_col).between(min_seq, max_seq))
    if not fits_broadcast(seen_keys):
        seen_keys = seen_keys.join(
            batch.select(*key_cols).distinct(), key_cols, "left_semi"
        )
    return distinct_df.join(seen_keys, key_cols, "left_anti").select(*batch.columns)


def _split_feed_into_files(store: Store, folder: Folder, spec: TableSpec) -> str:
    """Split a single-file feed if not already done, and return its directory in the store."""
    table = f"{spec.name}_deliveries"
    size = folder.size(export_file_name(spec))
    if table not in store:
        df = scan_table(store.spark, folder.uri, spec)
        rows_per_file = math.ceil(df.count() / BACKLOG_BATCHES)
        store.put(table, store.save(table, df, rows_per_file=rows_per_file))
        store.notes[f"{table}_from_bytes"] = size
    elif store.notes[f"{table}_from_bytes"] != size:
        raise ValueError(
            f"{export_file_name(spec)} has changed; a growing feed must be a folder"
        )
    return store.tables[table].folders[0]
