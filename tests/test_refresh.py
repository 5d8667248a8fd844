"""Tests for the end-to-end refresh pipeline and the CLI that runs it and all other jobs."""

import inspect
from unittest import mock

import pytest

from frostline import cli
from frostline.catalog import JOBS
from tests.support import read_csv_rows


def test_every_job_has_a_subcommand_with_help(capsys):
    parser = cli.build_parser()
    for job_name in JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job_name, "--help"])
        assert f"usage: frostline {job_name}" in capsys.readouterr().out


def test_cli_saves_job_result(spark, sample_dir, tmp_path):
    with mock.patch.object(cli, "build_session", return_value=spark):
        assert (
            cli.main(
                [
                    "report_previews",
                    sample_dir,
                    "--rows",
                    "2",
                    "--save",
                    str(tmp_path / "top.csv"),
                ]
            )
            == 0
        )
    assert len(read_csv_rows(tmp_path / "top.csv")) == 8


def test_cli_reports_missing_input_in_one_line(spark, tmp_path, capsys):
    with mock.patch.object(cli, "build_session", return_value=spark):
        assert cli.main(["route_wise_risk", str(tmp_path)]) == 1
    assert (
        capsys.readouterr().err
        == f"frostline route_wise_risk: {tmp_path} has no table shipments\n"
    )
