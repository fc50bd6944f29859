"""Data quality check suites that compute all metrics and report every result before failing."""

import logging
import warnings
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count

from tableshift.operators.frames import alias_columns, union_all
from tableshift.sources.scan import create_literal_df

ERROR = "error"
WARNING = "warning"

_log = logging.getLogger(__name__)


class ChecksFailed(RuntimeError):
    """Raised when failed error-level checks must stop a job. ``report`` holds all results."""

    def __init__(self, report: "Report"):
        super().__init__(report.verdict)
        self.report = report


class ChecksFailedWarning(UserWarning):
    """Issued when error-level checks fail in a report-only job."""


@dataclass(frozen=True)
class Check:
    """An observed metric and its inclusive bounds. By default the metric must be 0."""

    name: str
    observed: int
    at_least: int = 0
    at_most: int | None = 0
    severity: str = ERROR

    @classmethod
    def equal(cls, name: str, observed: int, expected: int) -> "Check":
        """Create a check that passes when ``observed`` equals ``expected``."""
        return cls(name, observed, expected, expected)

    @classmethod
    def reaches(
        cls, name: str, observed: int, least: int = 1, severity: str = ERROR
    ) -> "Check":
        """Create a check that passes when ``observed`` is greater than or equal to ``least``."""
        return cls(name, observed, least, None, severity)

    @property
    def passed(self) -> bool:
        """Whether the observed value is within bounds."""
        exceeds_max = self.at_most is not None and self.observed > self.at_most
        return self.observed >= self.at_least and not exceeds_max


@dataclass(frozen=True)
class Report:
    """The results of a check suite. Warnings are reported but never fail the suite."""

    title: str
    checks: Sequence[Check]

    @property
    def failures(self) -> list[Check]:
        """The error-level checks that failed."""
        return [
            check
            for check in self.checks
            if check.severity == ERROR and not check.passed
        ]

    @property
    def verdict(self) -> str:
        """A one-line go/no-go summary."""
        failure_summary = ", ".join(
            f"{check.name} = {check.observed}" for check in self.failures
        )
        return (
            f"{self.title}: no-go ({failure_summary})"
            if failure_summary
            else f"{self.title}: go"
        )

    def require(self) -> None:
        """Raise ``ChecksFailed`` if any error-level check failed."""
        _log.info(self.verdict)
        if self.failures:
            raise ChecksFailed(self)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per check."""
        rows = [
            (check.name, check.severity, check.observed, check.passed)
            for check in self.checks
        ]
        schema = "check_name string, severity string, observed bigint, passed boolean"
        return create_literal_df(spark, rows, schema)

    def deliver(self, spark: SparkSession, strict: bool) -> DataFrame:
        """Return all results as a DataFrame. On failure, raise if ``strict`` and warn otherwise."""
        if strict:
            self.require()
        elif self.failures:
            warnings.warn(self.verdict, ChecksFailedWarning, stacklevel=3)
        return self.to_frame(spark)


def aggregate_metrics(rows: DataFrame, /, **aggregates: Column) -> DataFrame:
    """Compute integer aggregates in a single pass and return them as (name, value) rows."""
    metrics = {name: aggregate.cast("bigint") for name, aggregate in aggregates.items()}
    return rows.agg(*alias_columns(metrics)).unpivot([], list(metrics), "name", "value")


def row_counts(**tables: DataFrame) -> DataFrame:
    """Return the row count of each table in the ``aggregate_metrics`` format."""
    return union_all(
        aggregate_metrics(df, **{name: count("*")}) for name, df in tables.items()
    )


def collect_metrics(*metric_dfs: DataFrame) -> dict[str, int]:
    """Collect any number of ``aggregate_metrics`` results in a single query."""
    return dict(union_all(metric_dfs).collect())


def require_none(title: str, **offenders: DataFrame) -> None:
    """Raise ``ChecksFailed`` unless every named DataFrame of violations is empty."""
    counts = collect_metrics(row_counts(**offenders))
    Report(title, [Check(name, counts[name]) for name in offenders]).require()


def count_present_columns(rows: DataFrame, *columns: str) -> int:
    """Count how many of the given columns exist in the DataFrame."""
    return len(set(columns) & set(rows.columns))
