"""Copy consultations into the by-year table in stages, checkpointing progress in a ledger."""

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tableshift.operators.checks import Check, Report
from tableshift.plans.schema import BY_YEAR, CONSULTATIONS, YEARLY_PARTITIONING
from tableshift.session import run_concurrently
from tableshift.sources.layout import in_periods, is_out_of_range, write_partitioned
from tableshift.sources.scan import create_literal_df, scan_table
from tableshift.sources.store import Store, open_output

# Spec of the by-year table before the doctor foreign key is added.
UNLINKED_BY_YEAR = replace(BY_YEAR, fields=CONSULTATIONS.fields)

_LEDGER_COLUMNS = (
    "period string, run_number int, row_count bigint, rows_so_far bigint,"
    " min_id bigint, max_id bigint, fee_total string"
)


class _LedgerEntry(NamedTuple):
    """Checkpoint for a copied partition. ``fee_total`` is a string: JSON has no exact decimals."""

    period: str
    run_number: int
    row_count: int
    rows_so_far: int
    min_id: int | None
    max_id: int | None
    fee_total: str


def progressive_partition_copy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pause_after: str = "2023",
    finish: bool = True,
) -> DataFrame:
    """Copy consultations into the by-year table, oldest partition first, and return the ledger.

    The run stops after the ``pause_after`` partition, as at the end of a maintenance window. With
    ``finish``, a second run then resumes using only the ledger and copies the rest. An interruption
    loses at most the partition in progress.
    """
    source = scan_table(spark, data_dir, CONSULTATIONS)
    store = open_output(spark, data_dir, out_dir)
    copy_periods(store, source, pause_after)
    if finish:
        store = Store(spark, store.root.uri)
        copy_periods(store, source, YEARLY_PARTITIONING.labels[-1])
    ledger_df = create_literal_df(spark, _read_ledger(store), _LEDGER_COLUMNS)
    return ledger_df.withColumn("fee_total", col("fee_total").cast("decimal(20,2)"))


def copy_periods(store: Store, source: DataFrame, last_label: str) -> None:
    """Copy the partitions not yet in the ledger, up to and including ``last_label``, as one run.

    Each ledger entry is published in the same commit as the partition's rows. Its statistics are
    computed from the written files, and the row count is checked against the source.
    """
    if last_label not in YEARLY_PARTITIONING.labels:
        raise ValueError(
            f"{last_label!r} is none of the periods {YEARLY_PARTITIONING.labels}"
        )
    ledger = _read_ledger(store)
    pending_labels = YEARLY_PARTITIONING.labels[
        len(ledger) : YEARLY_PARTITIONING.labels.index(last_label) + 1
    ]
    run_number = ledger[-1].run_number + 1 if ledger else 1
    for label in pending_labels:
        row_count, min_id, max_id, fee_total = _copy_period(store, source, label)
        cumulative_count = row_count + sum(entry.row_count for entry in ledger)
        ledger.append(
            _LedgerEntry(
                label,
                run_number,
                row_count,
                cumulative_count,
                min_id,
                max_id,
                str(fee_total),
            )
        )
        store.publish(ledger=[entry._asdict() for entry in ledger])


def _copy_period(store: Store, source: DataFrame, label: str) -> tuple:
    """Append one partition, validate its row count and return its statistics.

    Out-of-range rows are quarantined when the first partition is copied.
    """
    in_partition = in_periods(YEARLY_PARTITIONING, [label])
    batch_df = source.filter(
        in_partition | is_out_of_range(YEARLY_PARTITIONING)
        if label == YEARLY_PARTITIONING.labels[0]
        else in_partition
    )
    written_df, expected_count = run_concurrently(
        store.spark,
        lambda: write_partitioned(store, UNLINKED_BY_YEAR, batch_df, append=True),
        source.filter(in_partition).count,
    )
    fee_total = coalesce(F.sum("fee_amount"), lit(0))
    stats = written_df.agg(count("*"), F.min("id"), F.max("id"), fee_total).first()
    Report("rows per period", [Check.equal(label, stats[0], expected_count)]).require()
    return tuple(stats)


def _read_ledger(store: Store) -> list[_LedgerEntry]:
    return [_LedgerEntry(**entry) for entry in store.notes.get("ledger", [])]
