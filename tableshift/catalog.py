"""Job discovery, and the reference SQL that defines each job's expected output."""

import inspect
from collections.abc import Callable
from functools import cache
from pathlib import Path
from string import Template

from pyspark.sql import DataFrame

from tableshift.plans.coexistence import addresses, intake, retention, sync, views
from tableshift.plans.matching import doctors, learned, patients, registry, spellings
from tableshift.plans.partitions import copies, cutover, ranges, reads, staged_copy
from tableshift.plans.phases import contract, expand, integrity, load, migrate, rollback
from tableshift.plans.privacy import ssn
from tableshift.plans.quality import comparisons, constraints, gates, suites
from tableshift.plans.reports import counts, listings, statistics
from tableshift.streaming import intake as streaming_intake
from tableshift.streaming import monitors
from tableshift.streaming import sync as streaming_sync

_MODULES = (
    load,
    expand,
    contract,
    rollback,
    migrate,
    integrity,
    views,
    sync,
    intake,
    addresses,
    retention,
    copies,
    staged_copy,
    ranges,
    cutover,
    reads,
    ssn,
    suites,
    gates,
    constraints,
    comparisons,
    doctors,
    spellings,
    patients,
    learned,
    registry,
    counts,
    listings,
    statistics,
    streaming_sync,
    streaming_intake,
    monitors,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find all public functions that take ``spark`` and ``data_dir`` and return a DataFrame."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and _is_job(member)
    }


def has_reference_sql(name: str) -> bool:
    """Return whether a job has reference SQL. Approximate and model-based jobs have none."""
    return name in _find_sql_files()


def read_reference_sql(name: str) -> str:
    """Return the DuckDB SQL that computes a job's expected rows from the exported tables.

    The query is stored next to the job as ``NAME.sql`` and favours clarity over performance. Each
    ``${other}`` placeholder is expanded to the query of that name.
    """
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8"))
    return template.safe_substitute(
        {ref: read_reference_sql(ref) for ref in template.get_identifiers()}
    )


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    positional = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
        and parameter.kind is not parameter.KEYWORD_ONLY
    ]
    is_candidate = positional == [
        "spark",
        "data_dir",
    ] and not function.__name__.startswith("_")
    return is_candidate and signature.return_annotation is DataFrame
