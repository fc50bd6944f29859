"""Verify column profiles and approximate statistics against exact values computed in Python."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import datetime

import pytest

from tableshift.plans import schema
from tableshift.plans.reports import statistics
from tests.support import read_export, write_export


@pytest.fixture(params=["awkward", "sample", "empty"])
def data_dir(request, tmp_path) -> str:
    if request.param == "empty":
        return write_export(
            tmp_path, dict.fromkeys(schema.OLD_TABLES + schema.LIVE_TABLES, [])
        )
    return request.getfixturevalue(request.param)


def read_column_values(data_dir: str, *specs) -> dict[tuple[str, str], list]:
    rows_by_spec = {spec: read_export(data_dir, spec) for spec in specs}
    return {
        (spec.export_name, column_name): [row[column_name] for row in rows]
        for spec, rows in rows_by_spec.items()
        for column_name in spec.columns
    }


def to_sql_string(value) -> str:
    if isinstance(value, datetime):
        return value.isoformat(" ", "microseconds")
    return str(value).lower() if isinstance(value, bool) else str(value)


def test_column_profiles_are_exact_and_redact_ssn_values(spark, data_dir):
    values_by_column = read_column_values(
        data_dir, schema.LIVE_PATIENTS, schema.LIVE_CONSULTATIONS
    )
    profiles = statistics.profile_columns(spark, data_dir).collect()
    assert sorted(row[:2] for row in profiles) == sorted(values_by_column)
    for row in profiles:
        values = values_by_column[row[:2]]
        distinct = set(values) - {None}
        has_min_max = distinct and not row.column_name.startswith("ssn")
        min_max = (
            (to_sql_string(min(distinct)), to_sql_string(max(distinct)))
            if has_min_max
            else (None, None)
        )
        assert row[4:] == (values.count(None), len(distinct), *min_max)


def test_distinct_estimates_are_within_five_percent(spark, data_dir):
    values_by_column = read_column_values(data_dir, *schema.OLD_TABLES)
    estimates = statistics.approx_column_statistics(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(values_by_column)
    for row in estimates:
        values = values_by_column[row[:2]]
        assert (row.row_count, row.null_count) == (len(values), values.count(None))
        assert row.distinct_estimate == pytest.approx(
            len(set(values) - {None}), rel=0.05
        )
        assert row.distinct_estimate <= row.row_count - row.null_count


def test_histogram_bounds_form_equi_depth_buckets(spark, data_dir):
    dates = sorted(
        row["consultation_date"] for row in read_export(data_dir, schema.CONSULTATIONS)
    )
    bounds = statistics.approx_histogram_bounds(spark, data_dir).collect()
    assert [row.percentile for row in bounds] == (list(range(1, 100)) if dates else [])
    for percentile, bound, count in bounds:
        target_rank = len(dates) * percentile / 100
        tolerance = len(dates) / 1000 + 1
        assert bound in dates and count == len(dates)
        assert (
            bisect_left(dates, bound) - tolerance
            <= target_rank
            <= bisect_right(dates, bound) + tolerance
        )


def test_common_values_include_all_hot_keys_and_exclude_rare_values(spark, data_dir):
    values_by_column = read_column_values(
        data_dir, schema.CONSULTATIONS, schema.PRESCRIPTIONS
    )
    common_values = statistics.approx_common_values(spark, data_dir).collect()
    for column, values in values_by_column.items():
        if column[1] in (
            "patient_id",
            "doctor_name",
            "consultation_id",
            "medication_name",
        ):
            estimates = {
                row.common_value: row.count_estimate
                for row in common_values
                if row[:2] == column
            }
            counts, threshold = Counter(map(str, values)), len(values) / 100
            assert {value for value in counts if counts[value] >= threshold} <= set(
                estimates
            )
            for value, estimate in estimates.items():
                assert counts[value] >= threshold / 2 >= abs(estimate - counts[value])
