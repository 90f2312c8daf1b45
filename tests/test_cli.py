"""Tests for the command-line interface."""

from datetime import datetime

import pytest

from dutybook import cli
from dutybook.plans import routines
from tests.support import collect_multiset, collect_tuples


def test_options_are_parsed_to_declared_types():
    parser = cli.build_parser()
    args = parser.parse_args(["timeclock_run", "in", "--as-of", "2025-01-31T18:00"])
    assert (args.data_dir, args.out_dir, args.as_of) == (
        "in",
        None,
        datetime(2025, 1, 31, 18),
    )
    years = parser.parse_args(
        ["attendance_by_year", "in", "--years", "2020", "2021"]
    ).years
    assert years == [2020, 2021]
    assert not parser.parse_args(
        ["append_visits", "in", "--no-copy-stored"]
    ).copy_stored


def test_every_job_prints_help(capsys):
    parser = cli.build_parser()
    for name in cli.discover_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--save" in capsys.readouterr().out


def test_save_option_writes_result(spark, awkward, awkward_dir, tmp_path):
    output_path = str(tmp_path / "result")
    cli.main(
        [
            "sql",
            awkward_dir,
            "SELECT count(*) AS visits FROM visits",
            "--save",
            output_path,
        ]
    )
    assert collect_tuples(spark.read.parquet(output_path)) == [
        (len(awkward["visits"]),)
    ]


@pytest.mark.parametrize("report", routines.REPORTS)
def test_sql_computes_only_referenced_report(
    spark, awkward_dir, tmp_path, monkeypatch, report
):
    for other_report in routines.REPORTS.keys() - {report}:
        monkeypatch.setitem(routines.REPORTS, other_report, None)
    statement = f"SELECT * FROM {report.upper()} UNION ALL SELECT * FROM {report}()"
    cli.main(["sql", awkward_dir, statement, "--save", f"{tmp_path}/lines"])
    expected = collect_tuples(cli.discover_jobs()[report](spark, awkward_dir))
    assert collect_multiset(
        spark.read.parquet(f"{tmp_path}/lines")
    ) == collect_multiset(2 * expected)
