"""Ingest new rows from the legacy application, which arrive as raw JSON lines without ids."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit

from tableshift.operators.constraints import (
    validate_uniqueness,
    validate_foreign_keys,
    validate_values,
)
from tableshift.operators.frames import union_all
from tableshift.operators.keys import assign_surrogate_keys, get_high_water_mark
from tableshift.operators.payloads import parse_payloads
from tableshift.plans.schema import (
    CONSULTATIONS,
    INTAKE_LINES,
    OLD_TABLES,
    PATIENTS,
    PRESCRIPTIONS,
)
from tableshift.plans.settings import RUN_TIME
from tableshift.session import run_concurrently
from tableshift.sources.layout import REASON, quarantine_table_name
from tableshift.sources.scan import Database, scan_table, scan_tables
from tableshift.sources.scratch import stage
from tableshift.sources.spec import TableSpec
from tableshift.sources.store import Store, open_output

_QUARANTINE_COLUMNS = (*INTAKE_LINES.columns, REASON)


def append_patients(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    feed_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Append the feed's valid new patients, keeping the first of any lines with the same number."""
    return append_lines(spark, data_dir, out_dir, feed_dir, PATIENTS, run_time)


def append_consultations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    feed_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Append the feed's valid new consultations that reference existing patients."""
    return append_lines(spark, data_dir, out_dir, feed_dir, CONSULTATIONS, run_time)


def append_prescriptions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    feed_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Append the feed's valid new prescriptions that reference existing consultations."""
    return append_lines(spark, data_dir, out_dir, feed_dir, PRESCRIPTIONS, run_time)


def intake_rejects(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    feed_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Quarantine every line that no append job would accept, with the first rule it violates."""
    store = open_output(spark, data_dir, out_dir)
    lines = scan_table(spark, feed_dir or data_dir, INTAKE_LINES).distinct()
    patients, consultations = scan_tables(spark, data_dir, PATIENTS, CONSULTATIONS)
    tables = {PATIENTS.name: patients, CONSULTATIONS.name: consultations}
    screened = run_concurrently(
        spark,
        *[partial(screen_lines, lines, spec, tables, run_time) for spec in OLD_TABLES],
    )
    unknown_table_lines = lines.filter(
        ~col("target_table").isin(*(spec.name for spec in OLD_TABLES))
    )
    screened.append(unknown_table_lines.withColumn(REASON, lit("unknown_table")))
    written = store.write(
        quarantine_table_name(INTAKE_LINES.name),
        union_all(map(_select_rejected, screened)),
    )
    store.publish()
    return written.select("line_id", "target_table", REASON)


def parse_intake_lines(
    lines: DataFrame, spec: TableSpec, run_time: datetime
) -> DataFrame:
    """Parse a table's line payloads into columns, setting ``reason`` if row-level checks fail."""
    fields = [field for field in spec.fields_except("id") if not field.parent]
    table_lines = lines.filter(col("target_table") == spec.name)
    return validate_values(
        parse_payloads(table_lines, "payload", fields, run_time), fields
    )


def screen_lines(
    lines: DataFrame,
    spec: TableSpec,
    tables: Mapping[str, DataFrame],
    run_time: datetime,
) -> DataFrame:
    """Run ``parse_intake_lines``, then validate foreign keys and uniqueness against ``tables``."""
    parsed = stage(parse_intake_lines(lines, spec, run_time))
    fk_checked = validate_foreign_keys(parsed, spec.fields, tables, "line_id")
    return validate_uniqueness(
        fk_checked, spec.fields, "line_id", tables.get(spec.name)
    )


def append_lines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    feed_dir: str | None,
    spec: TableSpec,
    run_time: datetime,
) -> DataFrame:
    """Append a table's accepted lines to its copy in ``out_dir``, and quarantine the rest.

    Ids continue from the table's high-water mark in ``line_id`` order. Each accepted line gets a
    receipt, which is published with its row and carried over to later outputs, so no line is
    processed twice. Returns all receipts, each holding the ``line_id`` and the new row. Tables
    already in ``out_dir`` take precedence over those in ``data_dir``.
    """
    store = open_output(spark, data_dir, out_dir)
    receipts_table = f"{spec.name}_receipts"
    quarantine_table = quarantine_table_name(f"{spec.name}_lines")
    Database(spark, data_dir).lend(store, receipts_table, quarantine_table)
    tables = _read_with_parent_tables(store, data_dir, spec)
    lines = scan_table(spark, feed_dir or data_dir, INTAKE_LINES).distinct()
    for processed in store.read_existing(receipts_table, quarantine_table):
        lines = lines.join(processed, "line_id", "left_anti")

    target = tables[spec.name]
    screened, last_id, _ = run_concurrently(
        spark,
        lambda: screen_lines(lines, spec, tables, run_time),
        lambda: get_high_water_mark(target),
        lambda: target if spec.name in store else store.write(spec.name, target),
    )
    accepted = screened.filter(isnull(REASON)).select("line_id", *spec.columns[1:])
    with_ids, _ = run_concurrently(
        spark,
        lambda: assign_surrogate_keys(accepted, ["line_id"], after=last_id),
        lambda: store.write(quarantine_table, _select_rejected(screened), append=True),
    )
    run_concurrently(
        spark,
        lambda: store.write(spec.name, with_ids.select(*spec.columns), append=True),
        lambda: store.write(
            receipts_table, with_ids.select("line_id", *spec.columns), append=True
        ),
    )
    store.publish()
    return store.read(receipts_table)


def _read_with_parent_tables(
    store: Store, data_dir: str, spec: TableSpec
) -> dict[str, DataFrame]:
    required_tables = {spec.name, *(field.parent for field in spec.fields)}
    return {
        table.name: scan_table(
            store.spark, store.root.uri if table.name in store else data_dir, table
        )
        for table in OLD_TABLES
        if table.name in required_tables
    }


def _select_rejected(screened: DataFrame) -> DataFrame:
    return screened.filter(isnotnull(REASON)).select(*_QUARANTINE_COLUMNS)
