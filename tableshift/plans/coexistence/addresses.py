"""Repair the address table before it becomes the single source of truth for addresses."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, expr, isnotnull, isnull

from tableshift.functions.times import timestamp_literal
from tableshift.operators.checks import (
    Check,
    Report,
    collect_metrics,
    require_none,
    row_counts,
)
from tableshift.operators.children import (
    find_unmatched_parents,
    enforce_single_primary,
    primary_faults,
)
from tableshift.operators.keys import assign_surrogate_keys, get_high_water_mark
from tableshift.plans import rules
from tableshift.plans.schema import ADDRESS_LINK, ADDRESSES, LIVE_PATIENTS
from tableshift.plans.settings import RUN_TIME
from tableshift.session import run_concurrently
from tableshift.sources.layout import REASON, quarantine_table_name
from tableshift.sources.scan import scan_table
from tableshift.sources.scratch import stage
from tableshift.sources.store import open_output


def backfill_missing_addresses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_time: datetime = RUN_TIME
) -> DataFrame:
    """Insert an address row for each inline address that has none, and return the new rows.

    The sync runs only from the new table to the legacy columns, so the contract phase would lose
    the legacy application's writes. A new row is primary only if its patient has no primary address
    yet. Partial addresses and fragments are quarantined. Rerunning the job adds no rows.
    """
    store = open_output(spark, data_dir, out_dir)
    if ADDRESSES.name not in store:
        store.write(ADDRESSES.name, scan_table(spark, data_dir, ADDRESSES))
    addresses = store.read(ADDRESSES.name)
    unmatched = find_unmatched_parents(
        scan_table(spark, data_dir, LIVE_PATIENTS), addresses, ADDRESS_LINK
    )
    primary_flags = addresses.groupBy("patient_id").agg(
        bool_or("is_primary").alias("has_primary")
    )
    derived_columns = {
        "is_primary": expr("has_primary IS NOT TRUE"),
        "created_at": timestamp_literal(run_time),
    }
    home_addresses = rules.build_home_addresses(unmatched, fragments=True)
    missing = home_addresses.join(primary_flags, "patient_id", "left").withColumns(
        derived_columns
    )
    missing, last_id = run_concurrently(
        spark,
        lambda: stage(missing.drop("has_primary")),
        lambda: get_high_water_mark(addresses),
    )
    quarantined = store.write(
        quarantine_table_name(ADDRESSES.name), missing.filter(isnotnull(REASON))
    )
    new_addresses = assign_surrogate_keys(
        missing.filter(isnull(REASON)).drop(REASON), ["patient_id"], after=last_id
    )
    written = store.write(ADDRESSES.name, new_addresses, append=True)
    metrics = collect_metrics(
        row_counts(inline_only=unmatched, added=written, refused=quarantined)
    )
    completeness_check = Check.equal(
        "handled", metrics["added"] + metrics["refused"], metrics["inline_only"]
    )
    Report("address backfill", [completeness_check]).require()
    store.publish()
    return written


def mend_primary_addresses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enforce exactly one primary address per patient with addresses, and return the changed flags.

    The primary with the highest id is kept, as in a rollback. If there is none, the address with
    the highest id is promoted.
    """
    store = open_output(spark, data_dir, out_dir)
    addresses = scan_table(spark, data_dir, ADDRESSES)
    repaired = enforce_single_primary(
        addresses.selectExpr("*", "is_primary AS was_primary"), ADDRESS_LINK
    )
    written = store.write(ADDRESSES.name, repaired, remarks=["was_primary"])
    require_none("primary addresses", faults=primary_faults(written, ADDRESS_LINK))
    store.publish()
    return written.filter("is_primary != was_primary").select(
        "id", "patient_id", "is_primary"
    )
