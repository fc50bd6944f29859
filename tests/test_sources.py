"""Tests for schema enforcement, atomic publishing and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tableshift.plans.schema import ADDRESSES, DOCTORS, PATIENTS
from tableshift.sources import scratch
from tableshift.sources.layout import (
    compact,
    quarantine_table_name,
    write_with_quarantine,
)
from tableshift.sources.scan import Database, create_literal_df, scan_table
from tableshift.sources.spec import Field, SchemaMismatch, TableSpec, enforce_schema
from tableshift.sources.store import Store, open_output
from tests.support import to_multiset, write_export

PAIR_SPEC = TableSpec("pair", (Field("id", "bigint"), Field("name", "string")))


@pytest.mark.parametrize(
    ("ddl", "fault"),
    [
        ("id bigint", "name is missing"),
        ("id int, name string", "id is int"),
        ("id bigint, name string, more string", "more is not declared"),
    ],
)
def test_enforce_schema_rejects_mismatched_columns(spark, ddl, fault):
    with pytest.raises(SchemaMismatch, match=fault):
        enforce_schema(create_literal_df(spark, [], ddl), PAIR_SPEC, exact=True)


def test_columns_are_matched_by_name(spark):
    df = create_literal_df(spark, [("a", 0, 1)], "name string, more int, id bigint")
    assert to_multiset(enforce_schema(df, PAIR_SPEC)) == to_multiset([(1, "a")])


def test_publish_is_atomic_and_retains_old_releases(spark, out):
    store = Store(spark, out)
    store.write("one", spark.range(1))
    store.publish(step="first")
    store.write("one", spark.range(2), append=True)
    store.write("two", spark.range(5))
    assert list(Store(spark, out).tables) == ["one"]
    assert len(Store(spark, out).unused_folders()) == 2

    store.publish(step="second")
    latest_release = Store(spark, out)
    first_release = Store(spark, out, release=1)
    assert (latest_release.read("one").count(), latest_release.notes) == (
        3,
        {"step": "second"},
    )
    assert (first_release.read("one").count(), first_release.notes) == (
        1,
        {"step": "first"},
    )
    assert latest_release.unused_folders() == []


def test_second_concurrent_writer_fails_to_publish(spark, out):
    first_writer = Store(spark, out)
    second_writer = Store(spark, out)
    first_writer.publish()
    with pytest.raises(FileExistsError):
        second_writer.publish()


def test_append_rejects_schema_mismatch(spark, out):
    store = Store(spark, out)
    store.declare("pair", PAIR_SPEC.fields)
    with pytest.raises(ValueError, match="cannot append"):
        store.write("pair", spark.range(1), append=True)


@pytest.mark.parametrize(
    "output", ["data", "data/", "data/inner", ".", "other/../data"]
)
def test_rejects_output_path_overlapping_input(spark, tmp_path, output):
    with pytest.raises(ValueError, match="overlaps"):
        open_output(spark, f"file:{tmp_path}/data", f"{tmp_path}/{output}")


def test_output_falls_back_to_input_for_unchanged_tables(spark, tmp_path, out):
    export = write_export(tmp_path, {DOCTORS: [{"id": 1}], ADDRESSES: [{"id": 2}]})
    store = open_output(spark, export, out)
    store.write(DOCTORS.name, scan_table(spark, export, DOCTORS).limit(0))
    store.publish()
    database = Database(spark, out)
    assert (database.scan(DOCTORS).count(), database.scan(ADDRESSES).count()) == (0, 1)
    with pytest.raises(FileNotFoundError, match="no table patients"):
        database.scan(PATIENTS)


def test_compaction_preserves_valid_and_quarantined_rows(spark, tmp_path):
    store = Store(spark, str(tmp_path / "a folder with spaces"))
    ddl = "id bigint, raw string, reason string"
    for batch in (
        [(1, "a", None), (2, "b", "late")],
        [(3, "c", None), (4, "d", "late")],
    ):
        write_with_quarantine(
            store,
            "rows",
            create_literal_df(spark, batch, ddl),
            evidence=["raw"],
            append=True,
        )
    for name in list(store.tables):
        compact(store, name)
        assert len(store.tables[name].folders) == 1
    assert to_multiset(store.read("rows")) == to_multiset([(1,), (3,)])
    assert to_multiset(store.read(quarantine_table_name("rows"))) == to_multiset(
        [(2, "b", "late"), (4, "d", "late")]
    )


def test_intermediate_results_are_staged_in_scratch_dir(spark):
    (staged_file,) = scratch.stage(spark.range(1, numPartitions=1)).inputFiles()
    assert Path(scratch.get_scratch_dir(spark)).name in Path(staged_file).parts


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(SimpleNamespace(sparkContext=sc, conf={}))
