"""Tests for the command-line interface."""

import pytest

from tableshift.catalog import discover_jobs
from tableshift.cli import build_parser, main
from tableshift.plans import schema
from tableshift.sources.store import Store
from tests.support import write_export


def test_every_job_has_help(capsys):
    parser = build_parser()
    for args in (["--help"], *([name, "--help"] for name in discover_jobs())):
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args(args)
    assert "--key-file" in capsys.readouterr().out


def test_does_not_default_to_trial_key(capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["expand_patients", "anywhere"])
    assert "--key-file" in capsys.readouterr().err


def test_job_publishes_without_printing_sensitive_data(spark, tmp_path, out, capsys):
    # Synthetic SSN and key.
    export_dir = write_export(tmp_path, {schema.PATIENTS: [{"ssn": "123456789"}]})
    key_file = tmp_path / "key"
    key_file.write_bytes(b"k" * 32)
    assert (
        main(
            [
                "expand_patients",
                export_dir,
                "--out-dir",
                out,
                "--key-file",
                str(key_file),
            ]
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert "gender_new" in stdout and "123456789" not in stdout
    assert "patients" in Store(spark, out)


@pytest.mark.parametrize("options", [[], ["--strict"]])
def test_failed_checks_are_reported_with_exit_code_1(spark, awkward, capsys, options):
    assert main(["validate_gender", awkward, *options]) == 1
    captured = capsys.readouterr()
    assert "gender_columns" in captured.out and "no-go" in captured.err


def test_missing_table_prints_error_with_exit_code_2(spark, out, capsys):
    assert main(["activity_summary", out]) == 2
    assert capsys.readouterr().err.startswith(
        "activity_summary: no table live_partitioned"
    )


def test_save_option_writes_result_as_parquet(spark, awkward, out):
    assert main(["latest_consultations", awkward, "--count", "3", "--save", out]) == 0
    assert spark.read.parquet(out).count() == 3
