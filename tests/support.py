"""Test helpers for building small tables and inspecting results and query plans."""

import contextlib
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from tableshift.sources.scan import export_file_name
from tableshift.sources.spec import TableSpec
from tableshift.sources.store import Store

# Maps each column type to its Arrow type and a default for required columns that a test omits.
_ARROW_TYPES_AND_DEFAULTS = {
    "bigint": (pa.int64(), 1),
    "int": (pa.int32(), 1),
    "string": (pa.string(), "x"),
    "boolean": (pa.bool_(), True),
    "binary": (pa.binary(), b""),
    "date": (pa.date32(), date(1980, 1, 1)),
    "timestamp_ntz": (pa.timestamp("us"), datetime(2024, 6, 1)),
    "decimal(10,2)": (pa.decimal128(10, 2), Decimal("25.00")),
}


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def build_arrow_table(spec: TableSpec, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table for a spec, filling omitted required columns with valid defaults."""
    defaults = {
        field.name: (
            field.codes[0] if field.codes else _ARROW_TYPES_AND_DEFAULTS[field.type][1]
        )
        for field in spec.fields
        if field.required
    }
    schema = pa.schema(
        [
            (field.name, _ARROW_TYPES_AND_DEFAULTS[field.type][0])
            for field in spec.fields
        ]
    )
    return pa.Table.from_pylist([defaults | dict(row) for row in rows], schema)


def write_export(base_dir: Path, tables: Mapping[TableSpec, Sequence[Mapping]]) -> str:
    """Write tables as a Parquet export under ``base_dir`` and return the export path."""
    export_dir = base_dir / "export"
    export_dir.mkdir(parents=True, exist_ok=True)
    for spec, rows in tables.items():
        pq.write_table(
            build_arrow_table(spec, rows), export_dir / export_file_name(spec)
        )
    return str(export_dir)


def read_export(data_dir: str, spec: TableSpec) -> list[dict]:
    """Read an exported table without Spark."""
    return pq.read_table(Path(data_dir) / export_file_name(spec)).to_pylist()


def to_multiset(rows: DataFrame | Sequence[tuple]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = rows.collect()
    return Counter(map(tuple, rows))


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a result's columns and rows match a DuckDB query run on an export."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
        expected = connection.execute(sql)
        assert result_df.columns == [column[0] for column in expected.description]
        assert to_multiset(result_df) == to_multiset(expected.fetchall())


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the ``explain`` output without capturing stdout, which is not thread-safe."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


@contextlib.contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every query run in the block, including writes and batches."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_next_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(60_000)
        executions = status_store.executionsList()
        return 0 if executions.isEmpty() else executions.last().executionId() + 1

    start_id = get_next_execution_id()
    yield plans
    new_executions = map(
        status_store.execution, range(start_id, get_next_execution_id())
    )
    plans.extend(
        entry.get().physicalPlanDescription()
        for entry in new_executions
        if entry.isDefined()
    )


def compute_max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def list_files_recursively(directory: str) -> set[Path]:
    """Return all files in a directory and its subdirectories."""
    return {path for path in Path(directory).rglob("*") if path.is_file()}


@contextlib.contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


@contextlib.contextmanager
def stopped_at_release(number: int, *, published: bool = False) -> Iterator[None]:
    """Inject and expect a job failure just before a release is published (after if ``published``)."""
    original_publish = Store.publish

    def publish_or_fail(store: Store, **metadata) -> None:
        is_target_release = store.release + 1 == number
        if published or not is_target_release:
            original_publish(store, **metadata)
        if is_target_release:
            raise SimulatedJobFailure("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(Store, "publish", publish_or_fail)
        yield
