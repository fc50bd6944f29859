"""Populate the by-year tables and keep them in sync with their source until cutover."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, lit, when

from tableshift.operators.frames import union_all, union_with_label
from tableshift.operators.joins import join_dimension
from tableshift.operators.reconcile import change_counts, classify_changes
from tableshift.plans.partitions.ranges import open_by_year_table
from tableshift.plans.schema import (
    BY_YEAR,
    CONSULTATIONS,
    LIVE_CONSULTATIONS,
    PRESCRIPTIONS,
    YEARLY_PARTITIONING,
)
from tableshift.session import run_concurrently
from tableshift.sources.layout import (
    OUT_OF_RANGE,
    PERIOD,
    assign_range_partition,
    fill_missing_periods,
    is_out_of_range,
    quarantine_table_name,
    overwrite_periods,
    write_partitioned,
)
from tableshift.sources.scan import Database, create_literal_df, scan_table, scan_tables
from tableshift.sources.spec import Field
from tableshift.sources.store import open_output

PRESCRIPTIONS_BY_YEAR = replace(
    PRESCRIPTIONS,
    name="prescriptions_partitioned",
    fields=(
        *PRESCRIPTIONS.fields,
        CONSULTATIONS["consultation_date"],
        CONSULTATIONS["patient_id"],
        Field("outcome", "string"),
    ),
    partitioning=YEARLY_PARTITIONING,
)


def catch_up_partitions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append missing consultations to the by-year copy and return it with an ``added`` flag.

    The first run initializes the copy in ``out_dir``. The job is append-only and idempotent:
    existing files are never rewritten, so stale rows are not updated.
    """
    store = open_output(spark, data_dir, out_dir)
    source = scan_table(spark, data_dir, LIVE_CONSULTATIONS)
    spec = open_by_year_table(store, data_dir)
    existing = store.read(spec.name)
    processed_tables = [
        existing,
        *store.read_existing(quarantine_table_name(spec.name)),
    ]
    processed_keys = union_all(df.select(*BY_YEAR.key) for df in processed_tables)
    missing = source.join(processed_keys, list(BY_YEAR.key), "left_anti")
    added = write_partitioned(store, spec, missing, append=True)
    store.publish()
    output_columns = (
        "id",
        "consultation_date",
        "patient_id",
        "doctor_id",
        "fee_amount",
        "is_paid",
        PERIOD,
    )
    unchanged = existing.select(*output_columns, lit(False).alias("added"))
    return unchanged.union(added.select(*output_columns, lit(True)))


def repair_partitioned_copy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconcile the by-year copy with its source and return repair counts per partition.

    If the copy already exists in ``out_dir``, only the partitions that differ are overwritten.
    All partitions are published atomically.
    """
    store = open_output(spark, data_dir, out_dir)
    exists_in_output = BY_YEAR.name in store
    source = scan_table(spark, data_dir, LIVE_CONSULTATIONS).select(*BY_YEAR.columns)
    database = Database(spark, store.root.uri if exists_in_output else data_dir)
    target = database.scan(BY_YEAR)
    spec = database.current(BY_YEAR)
    partitioning = spec.partitioning
    changes = assign_range_partition(
        classify_changes(target, source, BY_YEAR.key), partitioning
    )
    repair_counts = changes.groupBy(PERIOD).agg(*change_counts())
    stale_partitions = partitioning.labels
    if exists_in_output:
        collected_counts = repair_counts.collect()
        stale_partitions = [
            row.period
            for row in collected_counts
            if row.inserted or row.updated or row.deleted
        ]
        repair_counts = create_literal_df(
            spark, collected_counts, repair_counts.schema.toDDL()
        )
    out_of_range_rows = union_with_label(
        {"source": source, "copy": target}, "side"
    ).filter(is_out_of_range(partitioning))
    run_concurrently(
        spark,
        lambda: overwrite_periods(
            store, spec, source, [*stale_partitions, OUT_OF_RANGE]
        ),
        lambda: store.write(
            quarantine_table_name(f"{BY_YEAR.name}_repair"), out_of_range_rows
        ),
    )
    store.publish()
    repaired_by_period = store.read(spec.name).groupBy(PERIOD)
    totals = repaired_by_period.agg(
        count("*").alias("row_count"), F.sum("fee_amount").alias("fee_total")
    )
    return fill_missing_periods(
        repair_counts.join(totals, PERIOD, "left"), partitioning
    ).fillna(0)


def rekey_prescriptions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Partition prescriptions by consultation period, adding the consultation's composite key.

    Prescriptions whose consultation is missing or outside all partition ranges are quarantined.
    """
    store = open_output(spark, data_dir, out_dir)
    prescriptions, consultations = scan_tables(
        spark, data_dir, PRESCRIPTIONS, CONSULTATIONS
    )
    consultation_keys = consultations.selectExpr(
        "id AS consultation_id", "patient_id", "consultation_date"
    )
    outcome = (
        when(isnull("consultation_date"), "orphan")
        .when(is_out_of_range(YEARLY_PARTITIONING), "no_partition")
        .otherwise("moved")
    )
    rekeyed = join_dimension(
        prescriptions, consultation_keys, "consultation_id"
    ).withColumn("outcome", outcome)
    written = write_partitioned(store, PRESCRIPTIONS_BY_YEAR, rekeyed)
    store.publish()
    quarantined = store.read(quarantine_table_name(PRESCRIPTIONS_BY_YEAR.name))
    all_prescriptions = written.unionByName(quarantined, allowMissingColumns=True)
    return all_prescriptions.select("id", *consultation_keys.columns, PERIOD, "outcome")
