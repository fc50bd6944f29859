"""Read and write all tables of a schema version."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tableshift.operators.profile import list_columns
from tableshift.session import run_concurrently
from tableshift.sources.layout import save_periods, write_clustered
from tableshift.sources.scan import Database
from tableshift.sources.spec import TableSpec
from tableshift.sources.store import Store

Tables = dict[str, DataFrame]


def read_version(
    spark: SparkSession,
    data_dir: str,
    specs: Sequence[TableSpec],
    optional: Sequence[TableSpec] = (),
) -> Tables:
    """Read the tables of one schema version, failing unless their columns match the specs exactly."""
    database = Database(spark, data_dir)
    specs_to_read = [*specs, *(spec for spec in optional if spec in database)]
    tables = database.scan_all(specs_to_read, exact=True)
    return {spec.name: df for spec, df in zip(specs_to_read, tables, strict=True)}


def write_version(
    store: Store, tables: Tables, specs: Sequence[TableSpec], *, cluster: bool = False
) -> None:
    """Write in full each table in ``specs`` that is present in ``tables``, concurrently.

    ``cluster`` also sorts each table across its files by its ``read_by`` columns.
    """

    def write_table(spec: TableSpec) -> None:
        df = tables[spec.name].select(*spec.columns)
        if spec.partitioning:
            store.put(spec.name, save_periods(store, spec, df, cluster=cluster))
        elif cluster and spec.read_by:
            write_clustered(store, spec, df)
        else:
            store.write(spec.name, df)

    run_concurrently(
        store.spark,
        *[partial(write_table, spec) for spec in specs if spec.name in tables]
    )


def read_written_tables(store: Store, specs: Sequence[TableSpec]) -> Tables:
    """Read the written tables back, selecting only their declared columns."""
    return {spec.name: store.read(spec.name).select(*spec.columns) for spec in specs}


def list_written_columns(store: Store, specs: Sequence[TableSpec]) -> DataFrame:
    """Return one row per column of the written tables, with its position and non-null count."""
    return list_columns(read_written_tables(store, specs))
