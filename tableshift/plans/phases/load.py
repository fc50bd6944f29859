"""Load an export of the legacy database, enforcing its declared constraints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tableshift.operators.checks import (
    Check,
    Report,
    aggregate_metrics,
    collect_metrics,
    row_counts,
)
from tableshift.operators.constraints import (
    validate_uniqueness,
    validate_foreign_keys,
    validate_values,
)
from tableshift.operators.keys import max_key
from tableshift.plans.phases.tables import Tables, read_version
from tableshift.plans.schema import OLD_TABLES, OLD_VERSION
from tableshift.sources.layout import quarantine_table_name, write_with_quarantine
from tableshift.sources.scan import create_literal_df
from tableshift.sources.store import Store, open_output

_LOAD_METRICS = ("rows_read", "rows_loaded", "rows_rejected", "next_id")


def load_initial_database(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the three legacy tables, quarantining constraint violations with a rejection reason.

    Parent tables load first, so rejections cascade to child rows. Among patients with the same
    number, the lowest id is kept. Returns each table's row counts and next available id.
    """
    store = open_output(spark, data_dir, out_dir, whole=True)
    source_tables = read_version(spark, data_dir, OLD_TABLES)
    loaded_tables: Tables = {}
    for spec in OLD_TABLES:
        df = validate_values(source_tables[spec.name], spec.fields)
        df = validate_foreign_keys(df, spec.fields, loaded_tables, "id")
        df = validate_uniqueness(df, spec.fields, "id")
        loaded_tables[spec.name] = write_with_quarantine(store, spec.name, df)

    summary = _summarise(store, source_tables)
    row_count_checks = [
        Check.equal(name, loaded + rejected, read)
        for name, read, loaded, rejected, _ in summary
    ]
    Report("rows loaded or rejected", row_count_checks).require()
    store.publish(
        version=OLD_VERSION, next_ids={name: next_id for name, *_, next_id in summary}
    )
    ddl = "table_name string, " + ", ".join(
        f"{metric} bigint" for metric in _LOAD_METRICS
    )
    return create_literal_df(spark, summary, ddl)


def _summarise(store: Store, source_tables: Tables) -> list[tuple]:
    metric_queries = []
    for name, source_df in source_tables.items():
        rejected_df = store.read(quarantine_table_name(name))
        agg_exprs = {
            f"{name}_rows_loaded": count("*"),
            f"{name}_next_id": max_key() + 1,
        }
        metric_queries.append(
            row_counts(
                **{f"{name}_rows_read": source_df, f"{name}_rows_rejected": rejected_df}
            )
        )
        metric_queries.append(aggregate_metrics(store.read(name), **agg_exprs))
    metrics = collect_metrics(*metric_queries)
    return [
        (name, *(metrics[f"{name}_{metric}"] for metric in _LOAD_METRICS))
        for name in source_tables
    ]
