"""Tests that data quality suites report failures and reconciliation detects every difference."""

import warnings
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from tableshift.operators.checks import ChecksFailed, ChecksFailedWarning
from tableshift.operators.reconcile import fingerprints, reconcile, reconcile_wide
from tableshift.plans import schema
from tableshift.plans.phases.contract import validate_contract
from tableshift.plans.quality import comparisons, constraints, suites
from tableshift.sources.scan import create_literal_df
from tests.support import to_multiset, read_export, write_export


def get_failed_checks(report_df) -> set[str]:
    return {row.check_name for row in report_df.collect() if not row.passed}


def test_failed_suite_reports_all_checks_then_warns_or_raises(spark, awkward):
    with pytest.warns(ChecksFailedWarning, match="gender: no-go"):
        assert suites.validate_gender(spark, awkward).count() == 4
    with pytest.raises(ChecksFailed) as exc_info:
        suites.validate_gender(spark, awkward, strict=True)
    assert len(exc_info.value.report.checks) == 4


def test_warning_level_checks_do_not_fail_suite(spark, tmp_path):
    tables = {schema.LIVE_PATIENTS: [{}], schema.ADDRESSES: [{"is_primary": False}]}
    with warnings.catch_warnings():
        warnings.simplefilter("error", ChecksFailedWarning)
        report_df = suites.validate_addresses(spark, write_export(tmp_path, tables))
    assert get_failed_checks(report_df) == {"primary_faults"}


def test_missing_tables_and_columns_fail_their_checks(spark, tmp_path):
    export = write_export(tmp_path, {schema.FINAL_PATIENTS: [{}]})
    assert get_failed_checks(suites.validate_addresses(spark, export)) == {
        "required_columns",
        "address_rows",
    }
    assert get_failed_checks(suites.validate_gender(spark, export)) == {
        "gender_columns",
        "null_codes",
    }


def test_contract_suite_fails_before_contract_phase(spark, awkward):
    expected = {"old_address_columns", "doctor_name_column", "null_genders"}
    assert get_failed_checks(validate_contract(spark, awkward)) == expected


def test_detects_primary_key_violations_and_incomplete_rows(spark, tmp_path):
    doctors = [{"id": id} for id in (1, 1, 1, 2, None, None)]
    export = write_export(tmp_path, {schema.DOCTORS: doctors})
    with pytest.warns(
        ChecksFailedWarning, match="no table live_patients, live_addresses"
    ):
        report_df = constraints.check_primary_keys(spark, export)
    assert report_df.collect() == [("live_doctors", 6, 2, 2, False)]
    assert constraints.find_incomplete_rows(spark, export)["live_doctors"].count() == 2


@pytest.mark.parametrize("compare", [reconcile, reconcile_wide])
def test_duplicate_rows_are_reconciled_by_count(spark, compare):
    source_df = create_literal_df(
        spark, [("a",)] * 3 + [(None,), ("b",)], "value string"
    )
    copy_df = create_literal_df(spark, [("a",), (None,), ("",)], "value string")
    expected = [("source", "a"), ("source", "a"), ("source", "b"), ("copy", "")]
    assert to_multiset(compare(source_df, copy_df)) == to_multiset(expected)


def test_fingerprints_distinguish_similar_groups(spark):
    groups = [
        [("x", None)],
        [(None, "x")],
        [("x", "")],
        [("", "x")],
        [("x", None)] * 3,
        [("a", "b"), ("c", "d")],
        [("a", "d"), ("c", "b")],
    ]
    rows = [(group_id, *row) for group_id, group in enumerate(groups) for row in group]
    df = create_literal_df(spark, rows, "number int, one string, other string")
    digests = {
        fingerprints(
            df.filter(f"number = {group_id}").drop("number"), lit("all")
        ).first()[2]
        for group_id in range(len(groups))
    }
    assert len(digests) == len(groups)


@pytest.mark.parametrize("database", ["awkward", "sample"])
def test_daily_fingerprints_match_iff_rows_are_equal(spark, request, database):
    data_dir = request.getfixturevalue(database)
    rows_by_day = defaultdict(lambda: (Counter(), Counter()))
    for side, spec in enumerate((schema.LIVE_CONSULTATIONS, schema.BY_YEAR)):
        for row in read_export(data_dir, spec):
            rows_by_day[row["consultation_date"].date()][side][
                frozenset(row.items())
            ] += 1
    expected = [
        (day, source.total(), copy.total(), source == copy)
        for day, (source, copy) in rows_by_day.items()
    ]
    result_df = comparisons.reconcile_by_fingerprint(spark, data_dir)
    assert to_multiset(
        result_df.drop("source_fingerprint", "copy_fingerprint")
    ) == to_multiset(expected)
