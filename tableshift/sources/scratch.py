"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from tableshift.session import is_local_mode

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_scratch_dir_lock = threading.Lock()


class ScratchDirNotConfigured(RuntimeError):
    """Raised when a cluster has no directory configured for intermediate results."""


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a single-machine session that names none falls back to a temporary folder.
    """
    sc = spark.sparkContext
    with _scratch_dir_lock:
        checkpoint_dir = sc.getCheckpointDir()
        scratch_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or checkpoint_dir
        if not scratch_dir:
            if not is_local_mode(spark):
                raise ScratchDirNotConfigured(
                    f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            scratch_dir = tempfile.mkdtemp(prefix="tableshift-")
        if not checkpoint_dir:
            sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_dir(spark)}/tableshift/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize the rows and truncate their lineage, preserving partitioning and order."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize the rows as Parquet so that downstream plans get size statistics and pruning."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "stage")
    rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)
