"""Read declared tables from an export directory or from an upstream job's output."""

from collections import ChainMap
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tableshift.functions.times import parse_periods
from tableshift.session import run_concurrently
from tableshift.sources.spec import TableSpec, enforce_schema
from tableshift.sources.store import Store


class Database:
    """The tables in a published store, or in an export with one ``NAME.parquet`` per table.

    A job's output contains only the tables it changed. Other tables are resolved from that job's
    input directory, so jobs can be chained without copying the whole database.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._layers = [Store(spark, data_dir)]
        while (base := self._layers[-1].base) and base not in self._folders():
            self._layers.append(Store(spark, base))

    def __contains__(self, spec: TableSpec) -> bool:
        return any(_has_table(layer, self._renamed(spec)) for layer in self._layers)

    @property
    def notes(self) -> Mapping[str, Any]:
        """Metadata recorded by upstream jobs, with the most recent value taking precedence."""
        return ChainMap(*(layer.notes for layer in self._layers))

    def holder(self, spec: TableSpec) -> Store:
        """Return the newest layer containing the table. An export is a store with no tables."""
        for layer in self._layers:
            if _has_table(layer, self._renamed(spec)):
                return layer
        raise FileNotFoundError(
            f"no table {spec.export_name} in {' or '.join(self._folders())}"
        )

    def current(self, spec: TableSpec) -> TableSpec:
        """Return the spec with the table's current name and stored partition ranges."""
        renamed_spec = self._renamed(spec)
        return (
            apply_stored_partitioning(self.holder(spec), renamed_spec)
            if spec in self
            else renamed_spec
        )

    def as_stored(self, spec: TableSpec) -> DataFrame:
        """Read the table without schema enforcement, dropping the store's partition column."""
        layer = self.holder(spec)
        spec = self._renamed(spec)
        if spec.name not in layer:
            return self._spark.read.parquet(layer.root / export_file_name(spec))
        df = layer.read(spec.name)
        partition_column = layer.tables[spec.name].partition_by
        return df.drop(partition_column) if partition_column else df

    def scan(self, spec: TableSpec, *, exact: bool = False) -> DataFrame:
        """Read the table with its declared schema; see ``enforce_schema`` for validation rules."""
        return enforce_schema(self.as_stored(spec), spec, exact=exact)

    def scan_all(
        self, specs: Sequence[TableSpec], *, exact: bool = False
    ) -> list[DataFrame]:
        """Read and validate several tables concurrently, returning them in the given order."""
        scans = [partial(self.scan, spec, exact=exact) for spec in specs]
        return run_concurrently(self._spark, *scans)

    def origin(self, spec: TableSpec) -> str:
        """Return a fingerprint that changes whenever the table is republished or re-exported."""
        layer = self.holder(spec)
        file_name = export_file_name(spec)
        if layer.release:
            return f"release {layer.release} of {layer.root.uri}"
        file_stats = (
            f"{layer.root.size(file_name)} bytes at {layer.root.modified(file_name)}"
        )
        return f"{file_stats} of {layer.root / file_name}"

    def lend(self, store: Store, *names: str) -> None:
        """Register the latest published version of each named table that ``store`` is missing."""
        for layer in self._layers:
            store.adopt(layer, *(name for name in names if name not in store))

    def _renamed(self, spec: TableSpec) -> TableSpec:
        return replace(
            spec, name=self.notes.get("renamed", {}).get(spec.name, spec.name)
        )

    def _folders(self) -> list[str]:
        return [layer.root.uri for layer in self._layers]


def apply_stored_partitioning(store: Store, spec: TableSpec) -> TableSpec:
    """Return the spec with the partition ranges recorded in the store, if any."""
    periods = spec.name in store and store.tables[spec.name].periods
    return (
        spec.with_periods(parse_periods(periods))
        if periods and spec.partitioning
        else spec
    )


def scan_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read one table from ``data_dir`` with its declared schema."""
    return Database(spark, data_dir).scan(spec)


def scan_tables(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> list[DataFrame]:
    """Read several tables from ``data_dir`` with their declared schemas, in the given order."""
    return Database(spark, data_dir).scan_all(specs)


def inspect_tables(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> list[DataFrame]:
    """Read tables as stored, for schema checks. A missing table yields no rows or columns."""
    database = Database(spark, data_dir)

    def read_or_empty(spec: TableSpec) -> DataFrame:
        return (
            database.as_stored(spec) if spec in database else spark.range(0).drop("id")
        )

    return run_concurrently(spark, *[partial(read_or_empty, spec) for spec in specs])


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small typed DataFrame, such as a lookup table, whose size the optimizer knows."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def export_file_name(spec: TableSpec) -> str:
    """Return the name of a table's Parquet file or directory in an export."""
    return f"{spec.export_name}.parquet"


def _has_table(layer: Store, spec: TableSpec) -> bool:
    return spec.name in layer or layer.root.exists(export_file_name(spec))
