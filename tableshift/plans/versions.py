"""Version-aware table reads for jobs that can run before or after a migration phase.

A published database records its schema version. An export does not, so the job's specs apply.
"""

import warnings
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tableshift.operators.checks import ChecksFailedWarning
from tableshift.plans import schema
from tableshift.sources.scan import Database
from tableshift.sources.spec import TableSpec

VERSIONS = {
    schema.OLD_VERSION: schema.OLD_TABLES,
    schema.EXPANDED_VERSION: schema.LIVE_TABLES + schema.PASSTHROUGH_TABLES,
    schema.CONTRACTED_VERSION: schema.FINAL_TABLES + schema.PASSTHROUGH_TABLES,
}


def scan_current(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> list[DataFrame]:
    """Read the tables in the given order, using the schema version recorded in ``data_dir``."""
    database = Database(spark, data_dir)
    return database.scan_all(resolve_versioned_specs(database, specs))


def scan_available(
    spark: SparkSession, data_dir: str, specs: Iterable[TableSpec]
) -> dict[TableSpec, DataFrame]:
    """Like ``scan_current``, but skip missing tables so that reports can cover the rest.

    Emits ``ChecksFailedWarning`` if a skipped table is required by a database in ``data_dir``.
    """
    database = Database(spark, data_dir)
    requested = dict.fromkeys(resolve_versioned_specs(database, specs))
    present = [spec for spec in requested if spec in database]
    if not present:
        raise FileNotFoundError(f"{data_dir} has none of the tables")
    required = {spec for tables in detect_databases(spark, data_dir) for spec in tables}
    if missing := [
        spec.export_name
        for spec in requested
        if spec in required and spec not in present
    ]:
        message = f"{data_dir}: no-go (no table {', '.join(missing)})"
        warnings.warn(message, ChecksFailedWarning, stacklevel=3)
    return dict(zip(present, database.scan_all(present), strict=True))


def detect_databases(spark: SparkSession, data_dir: str) -> list[tuple[TableSpec, ...]]:
    """Return the table specs of each database found. An export may contain both old and live."""
    database = Database(spark, data_dir)
    version = database.notes.get("version")
    candidates = (
        [VERSIONS[version]] if version else [schema.OLD_TABLES, schema.LIVE_TABLES]
    )
    return [
        tuple(
            spec
            for spec in specs
            if spec not in schema.PASSTHROUGH_TABLES or spec in database
        )
        for specs in candidates
        if any(spec in database for spec in specs)
    ]


def resolve_versioned_specs(
    database: Database, specs: Iterable[TableSpec]
) -> list[TableSpec]:
    """Resolve each spec to its definition in the database's recorded schema version, if any."""
    specs_by_name = {
        spec.name: spec for spec in VERSIONS.get(database.notes.get("version"), ())
    }
    return [specs_by_name.get(spec.name, spec) for spec in specs]
