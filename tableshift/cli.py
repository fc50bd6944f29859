"""Command-line interface: ``python -m tableshift JOB DATA_DIR [options]``.

A job's options are derived from its function's parameters. The exit code is 1 if validation checks
fail, and 2 if the arguments or input are invalid.
"""

import argparse
import inspect
import json
import logging
import sys
import warnings
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

from tableshift.catalog import discover_jobs
from tableshift.functions.crypto import Secret
from tableshift.functions.times import Periods, parse_periods
from tableshift.operators.checks import ChecksFailed, ChecksFailedWarning
from tableshift.plans.partitions.reads import NameSearch, NameSearches
from tableshift.session import build_session
from tableshift.sources.scratch import ScratchDirNotConfigured

# Terminal output ends up in logs, so these columns are never printed.
_SENSITIVE_COLUMNS = ("ssn", "ssn_decrypted", "ssn_encrypted", "kept_cipher")


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one job, show or save its result, and return the exit code."""
    options = vars(build_parser().parse_args(arguments))
    job, save_path, num_rows = (options.pop(name) for name in ("job", "save", "show"))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tableshift").setLevel(logging.INFO)
    spark = build_session()
    try:
        with warnings.catch_warnings(record=True) as caught:
            warnings.simplefilter("always", ChecksFailedWarning)
            result = discover_jobs()[job](spark, **options)
        check_failures = [
            entry.message for entry in caught if entry.category is ChecksFailedWarning
        ]
    except ChecksFailed as failure:
        result, check_failures, save_path = (
            failure.report.to_frame(spark),
            [failure],
            None,
        )
    except (ValueError, FileNotFoundError, ScratchDirNotConfigured) as error:
        print(f"{job}: {error}", file=sys.stderr)
        return 2
    if save_path:
        result.write.parquet(save_path)
    else:
        result.drop(*_SENSITIVE_COLUMNS).show(num_rows, truncate=40)
    for check_failure in check_failures:
        print(check_failure, file=sys.stderr)
    return 1 if check_failures else 0


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="tableshift", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "data_dir", help="an export folder, or the output of an earlier job"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to this new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=40, metavar="N", help="rows to print"
        )
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    name = parameter.name
    annotation = parameter.annotation
    default = parameter.default
    flag = f"--{name.replace('_', '-')}"
    if annotation is Secret:
        # Read the key from a file, as arguments show in process lists. Never default to the test key.
        help_text = "a file that holds exactly the key's bytes"
        parser.add_argument(
            f"{flag}-file", dest=name, type=_read_key, required=True, help=help_text
        )
    elif default is parameter.empty:
        parser.add_argument(flag, required=True)
    elif annotation is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    elif annotation is Periods:
        parser.add_argument(
            flag, type=parse_periods, default=default, help="LABEL=START/END,..."
        )
    elif annotation is NameSearches:
        help_text = (
            'JSON: {"NAME": {"last_name": ..., "first_name": ..., "before": ...}, ...}'
        )
        parser.add_argument(flag, type=_parse_searches, default=default, help=help_text)
    elif name == "run_time":
        now = datetime.now().replace(microsecond=0)
        parser.add_argument(
            flag, type=datetime.fromisoformat, default=now, help="default: now"
        )
    else:
        parse = {datetime: datetime.fromisoformat, int: int, float: float}.get(
            annotation, str
        )
        parser.add_argument(
            flag, type=parse, default=default, help="default: %(default)s"
        )


def _parse_searches(text: str) -> NameSearches:
    return {name: NameSearch(**terms) for name, terms in dict(json.loads(text)).items()}


def _read_key(path: str) -> Secret:
    try:
        return Secret(Path(path).read_bytes())
    except OSError as error:
        raise argparse.ArgumentTypeError(
            f"cannot read {path}: {error.strerror}"
        ) from None
