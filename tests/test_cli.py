"""Tests for the command-line interface."""

import inspect
import os
import shlex
import subprocess
import sys
from pathlib import Path

import pytest

from nightrate.cli import build_parser, main
from nightrate.sources.tables import read_listings

REPO_ROOT = Path(__file__).resolve().parents[1]
COMMAND_PREFIX = "python -m nightrate "
README_COMMANDS = [
    line
    for line in (REPO_ROOT / "README.md").read_text().splitlines()
    if line.startswith(COMMAND_PREFIX)
]


@pytest.mark.parametrize("line", README_COMMANDS)
def test_readme_commands_match_job_signatures(line):
    options = vars(
        build_parser().parse_args(shlex.split(line.removeprefix(COMMAND_PREFIX)))
    )
    del options["master"]
    inspect.signature(options.pop("job")).bind("session", **options)


def test_passes_options_to_job(spark, small_dir, tmp_path):
    input_path = f"{small_dir}/raw_listings.parquet"
    assert (
        main(
            [
                "preprocess",
                "--data",
                input_path,
                "--out",
                str(tmp_path),
                "--as-of",
                "2040-01-01",
            ],
            spark,
        )
        == 0
    )
    assert (
        read_listings(spark, str(tmp_path))
        .selectExpr("min(days_since_review)")
        .first()[0]
        > 5000
    )


def test_missing_input_exits_with_error_message(spark, tmp_path, capsys):
    assert (
        main(
            ["figures", "--data", str(tmp_path / "absent.csv"), "--out", str(tmp_path)],
            spark,
        )
        == 2
    )
    assert "absent.csv" in capsys.readouterr().err
