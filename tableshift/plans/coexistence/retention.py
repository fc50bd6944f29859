"""Delete patients whose records have not been updated within the retention period."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tableshift.functions.times import timestamp_literal
from tableshift.operators.checks import require_none
from tableshift.operators.deletion import cascade_delete, find_referenced_ids
from tableshift.operators.frames import union_all
from tableshift.plans.schema import (
    ADDRESSES,
    BY_YEAR,
    LIVE_CONSULTATIONS,
    LIVE_PATIENTS,
)
from tableshift.plans.versions import scan_current
from tableshift.session import run_concurrently
from tableshift.sources.store import open_output


def delete_patients_cascade(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    updated_before: datetime = datetime(2020, 1, 1),
) -> DataFrame:
    """Delete patients last updated before the cutoff and their addresses, returning each outcome.

    A patient still referenced by a consultation or its by-year copy is refused and keeps all rows.
    """
    store = open_output(spark, data_dir, out_dir)
    patients, addresses, *consultation_tables = scan_current(
        spark, data_dir, LIVE_PATIENTS, ADDRESSES, LIVE_CONSULTATIONS, BY_YEAR
    )
    expired_patients = patients.filter(
        col("updated_at") < timestamp_literal(updated_before)
    )
    deletion = cascade_delete(
        expired_patients, patients, addresses, consultation_tables, "patient_id"
    )
    _, retained_addresses = run_concurrently(
        spark,
        lambda: store.write(LIVE_PATIENTS.name, deletion.parents),
        lambda: store.write(ADDRESSES.name, deletion.children),
    )
    remaining_references = union_all(
        df.select("patient_id") for df in (retained_addresses, *consultation_tables)
    )
    deleted = deletion.outcomes.filter("outcome = 'deleted'")
    require_none(
        "deletion",
        new_orphans=find_referenced_ids(remaining_references, "patient_id", deleted),
    )
    store.publish()
    return deletion.outcomes.withColumnRenamed("children_deleted", "addresses_deleted")
