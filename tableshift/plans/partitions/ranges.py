"""Create and maintain the range partitions of the by-year table."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tableshift.functions.times import Period, Periods
from tableshift.operators.checks import Check, Report, collect_metrics, row_counts
from tableshift.plans.schema import BY_YEAR
from tableshift.sources.layout import (
    is_fully_merged,
    quarantine_table_name,
    overwrite_periods,
    write_partitioned,
)
from tableshift.sources.scan import Database, apply_stored_partitioning
from tableshift.sources.spec import TableSpec
from tableshift.sources.store import Store, open_output


def split_future_period(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    year: int = 2026,
    ranges: Periods = (),
) -> DataFrame:
    """Split the first year off the open-ended partition and return the whole table.

    Only that partition is read and rewritten; a year that is already split off is left unchanged.
    Later jobs use the new ranges. ``ranges`` sets the table's initial partitioning.
    """
    store = open_output(spark, data_dir, out_dir)
    spec = open_by_year_table(store, data_dir, ranges)
    year_period = Period(str(year), datetime(year, 1, 1), datetime(year + 1, 1, 1))
    *closed_periods, last_period = spec.partitioning.periods
    if year_period not in closed_periods:
        if (last_period.start, last_period.end) != (year_period.start, None):
            raise ValueError(f"no open-ended period starts with {year}")
        spec = spec.with_periods(
            (*closed_periods, year_period, replace(last_period, start=year_period.end))
        )
        labels = [year_period.label, last_period.label]
        before_df = store.load(store.tables[spec.name].only(labels))
        overwrite_periods(store, spec, before_df, labels)
        after_df = store.load(store.tables[spec.name].only(labels))
        metrics = collect_metrics(row_counts(before=before_df, after=after_df))
        Report(
            "split", [Check.equal("rows", metrics["after"], metrics["before"])]
        ).require()
    store.publish()
    return store.read(spec.name)


def open_by_year_table(store: Store, data_dir: str, ranges: Periods = ()) -> TableSpec:
    """Add the by-year table to the store if missing, and return its current spec.

    Partitions written by an earlier job are reused without copying. Otherwise the table is
    partitioned by ``ranges`` (default: its current ranges), and out-of-range rows are quarantined.
    """
    database = Database(store.spark, data_dir)
    stored_spec = database.current(BY_YEAR)
    spec = stored_spec.with_periods(ranges) if ranges else stored_spec
    if spec.name in store:
        return apply_stored_partitioning(store, spec)
    if spec == stored_spec and is_fully_merged(database.holder(spec), spec.name):
        database.lend(store, spec.name, quarantine_table_name(spec.name))
    else:
        write_partitioned(store, spec, database.scan(spec))
    return spec
