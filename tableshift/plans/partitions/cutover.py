"""Cutover jobs that make the by-year table the only consultations table."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull, lit, struct, when

from tableshift.functions.times import Period, Periods
from tableshift.operators.changes import SEQUENCE_COLUMN
from tableshift.operators.checks import require_none
from tableshift.operators.constraints import (
    flag_rejections,
    validate_foreign_keys,
    validate_values,
)
from tableshift.operators.frames import any_column_differs, union_all
from tableshift.operators.joins import join_dimension
from tableshift.operators.keys import assign_surrogate_keys, get_high_water_mark
from tableshift.operators.reconcile import fingerprints
from tableshift.plans.coexistence import views
from tableshift.plans.partitions.ranges import open_by_year_table
from tableshift.plans.schema import (
    BY_YEAR,
    CONSULTATION_CHANGES,
    DOCTORS,
    LIVE_CONSULTATIONS,
    LIVE_PATIENTS,
    YEARLY_PARTITIONING,
)
from tableshift.plans.versions import scan_current
from tableshift.session import run_concurrently
from tableshift.sources.layout import (
    PERIOD,
    REASON,
    assign_range_partition,
    is_out_of_range,
    quarantine_table_name,
    save_periods,
    write_partitioned,
)
from tableshift.sources.scan import Database, scan_table
from tableshift.sources.scratch import stage
from tableshift.sources.spec import Field, TableSpec
from tableshift.sources.store import Store, open_output

RECEIPTS = "consultation_inserts_receipts"
QUARANTINED_INSERTS = quarantine_table_name("consultation_inserts")
SUPERSEDED = "consultations_superseded"
PERIODS_WITH_ARCHIVE = (
    Period("archive", datetime.min, YEARLY_PARTITIONING.periods[0].start),
    *YEARLY_PARTITIONING.periods,
)

_LAST_ID_KEY = "last_consultation_id"
_OUTCOME = Field("outcome", "string")


def append_partitioned_consultations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    feed_dir: str | None = None,
) -> DataFrame:
    """Append valid inserts from the change feed to the by-year table, continuing the id sequence.

    Existing rows are never rewritten. Accepted changes are recorded in the receipts table and the
    rest are quarantined, so reruns are idempotent. The id high-water mark is persisted, so ids are
    not reused even after a delete. Returns all receipts: ``change_seq``, the row and its period.
    """
    store = open_output(spark, data_dir, out_dir)
    spec = open_for_inserts(store, data_dir)
    changes_df = scan_table(spark, feed_dir or data_dir, CONSULTATION_CHANGES)
    append_inserts(store, data_dir, spec, changes_df)
    store.publish()
    return store.read(RECEIPTS)


def open_for_inserts(store: Store, data_dir: str) -> TableSpec:
    """Register the input's by-year table, receipts and quarantined inserts in the store."""
    spec = open_by_year_table(store, data_dir)
    Database(store.spark, data_dir).lend(store, RECEIPTS, QUARANTINED_INSERTS)
    store.declare(
        RECEIPTS,
        (CONSULTATION_CHANGES[SEQUENCE_COLUMN], *spec.fields, Field(PERIOD, "string")),
    )
    return spec


def append_inserts(
    store: Store, data_dir: str, spec: TableSpec, changes: DataFrame
) -> None:
    """Append unprocessed inserts with new ids, quarantining invalid ones. The caller publishes."""
    database = Database(store.spark, data_dir)
    legacy_df, patients_df, doctors_df = scan_current(
        store.spark, data_dir, LIVE_CONSULTATIONS, LIVE_PATIENTS, DOCTORS
    )
    inserts_df = changes.filter("op = 'INSERT'").distinct()
    for processed_df in store.read_existing(RECEIPTS, QUARANTINED_INSERTS):
        inserts_df = inserts_df.join(processed_df, SEQUENCE_COLUMN, "left_anti")

    fields = spec.fields_except("id")
    parent_tables = {"patients": patients_df, "doctors": doctors_df}
    flagged_df = flag_rejections(
        validate_values(inserts_df, fields),
        no_partition=is_out_of_range(spec.partitioning),
    )
    # The legacy application may have allocated ids since the high-water mark was saved.
    existing_dfs = [
        legacy_df,
        *store.read_existing(spec.name, quarantine_table_name(spec.name)),
    ]
    validated_df, max_id = run_concurrently(
        store.spark,
        lambda: stage(
            validate_foreign_keys(flagged_df, fields, parent_tables, SEQUENCE_COLUMN)
        ),
        lambda: get_high_water_mark(union_all(df.select("id") for df in existing_dfs)),
    )
    last_id = max(
        max_id,
        *(
            metadata.get(_LAST_ID_KEY, max_id)
            for metadata in (store.notes, database.notes)
        ),
    )
    valid_df = validated_df.filter(isnull(REASON)).select(
        SEQUENCE_COLUMN, *spec.columns[1:]
    )
    keyed_df = assign_surrogate_keys(valid_df, [SEQUENCE_COLUMN], after=last_id).select(
        SEQUENCE_COLUMN, *spec.columns
    )
    receipts_df = assign_range_partition(keyed_df, spec.partitioning)
    inserted_count, *_ = run_concurrently(
        store.spark,
        lambda: write_partitioned(store, spec, keyed_df, append=True).count(),
        lambda: store.write(RECEIPTS, receipts_df, append=True),
        lambda: store.write(
            QUARANTINED_INSERTS, validated_df.filter(isnotnull(REASON)), append=True
        ),
    )
    store.notes[_LAST_ID_KEY] = last_id + inserted_count


def retire_old_consultations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    ranges: Periods = PERIODS_WITH_ARCHIVE,
) -> DataFrame:
    """Publish the by-year table as ``consultations``, backfilling legacy rows with missing ids.

    ``outcome`` is ``carried`` for backfilled rows; otherwise it is ``copy_only``, ``same`` or
    ``differs``, based on a comparison with the legacy row. Legacy rows with no identical final row
    are saved in the superseded table. ``ranges`` must cover every row. Later jobs resolve the
    by-year table under its new name, and the legacy view reads from it.
    """
    store = open_output(spark, data_dir, out_dir)
    database = Database(spark, data_dir)
    table_name = LIVE_CONSULTATIONS.name
    fields = (*BY_YEAR.fields, _OUTCOME)
    spec = replace(BY_YEAR, name=table_name, fields=fields).with_periods(ranges)
    legacy_df, by_year_df = scan_current(spark, data_dir, LIVE_CONSULTATIONS, BY_YEAR)
    # Restore rows that were quarantined for falling outside the previous partition ranges.
    quarantined_dfs = database.holder(BY_YEAR).read_existing(
        quarantine_table_name(database.current(BY_YEAR).name)
    )
    by_year_df = union_all([by_year_df, *quarantined_dfs])

    legacy_lookup_df = legacy_df.select("id", struct("*").alias("_old"))
    joined_df = join_dimension(
        by_year_df, legacy_lookup_df, "id", spread=YEARLY_PARTITIONING.column
    ).alias("copy")
    outcome = (
        when(isnull("_old"), "copy_only")
        .when(any_column_differs("copy", "_old", legacy_df.columns), "differs")
        .otherwise("same")
    )
    legacy_only_df = legacy_df.join(
        by_year_df.select("id").distinct(), "id", "left_anti"
    )
    final_df = joined_df.select(
        *by_year_df.columns, outcome.alias("outcome")
    ).unionByName(
        legacy_only_df.withColumn("outcome", lit("carried")), allowMissingColumns=True
    )
    files = save_periods(store, spec, final_df)
    if files.without(spec.partitioning.labels).folders:
        raise ValueError("the ranges leave some consultations without a period")
    store.put(table_name, files.hiding(_OUTCOME.name))
    written_df = store.load(files)

    preserved_df = written_df.filter("outcome IN ('same', 'carried')").select(
        *legacy_df.columns
    )
    superseded_df = store.write(
        SUPERSEDED, legacy_df.join(preserved_df, "id", "left_anti")
    )
    expected_df, actual_df = (
        fingerprints(df, lit(table_name))
        for df in (legacy_df, preserved_df.unionByName(superseded_df))
    )
    require_none("retirement", old_rows_lost=expected_df.exceptAll(actual_df))
    store.publish(renamed={BY_YEAR.name: table_name})
    views.register_view(
        views.LEGACY_VIEW, views.build_legacy_consultations_view(written_df)
    )
    return written_df.select(*BY_YEAR.columns, PERIOD, "outcome")
