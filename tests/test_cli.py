"""Tests for the command-line interface."""

from datetime import date, datetime

import pytest

from barwise import cli
from barwise.jobs import JOBS
from tests.support import assert_same_rows

AS_OF = "--as-of=2025-07-03T12:00"


@pytest.fixture(autouse=True)
def reuse_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_help_lists_every_job():
    assert set(JOBS) <= set(cli.build_parser().format_help().split())


def test_options_match_job_parameters():
    parse = cli.build_parser().parse_args
    refresh_args = parse(
        ["daily_refresh", "in", "--as-of", "2025-07-04T17:30+05:30", "--max-tables=2"]
    )
    assert (refresh_args.as_of, refresh_args.max_tables) == (
        datetime(2025, 7, 4, 12),
        2,
    )
    backfill_args = parse(
        ["summary_backfill", "in", "--months", "2025-05-01", "2025-06-01"]
    )
    assert backfill_args.months == [date(2025, 5, 1), date(2025, 6, 1)]


def test_result_is_saved(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        cli.main(["source_freshness", awkward_dir, AS_OF, "--save", output_path]) == 0
    )
    assert_same_rows(
        spark.read.parquet(output_path), JOBS["source_freshness"](spark, awkward_dir)
    )


def test_known_error_prints_message_and_exits_nonzero(awkward_dir, tmp_path, capsys):
    assert (
        cli.main(
            ["commentary_requests", awkward_dir, AS_OF, "--report-dir", str(tmp_path)]
        )
        == 1
    )
    assert "There is no report" in capsys.readouterr().err


def test_time_dependent_job_requires_as_of(capsys):
    with pytest.raises(SystemExit):
        cli.main(["daily_refresh", "in"])
    assert "required: --as-of" in capsys.readouterr().err


def test_error_names_missing_input_table(tmp_path, capsys):
    assert cli.main(["summary_table", str(tmp_path)]) == 1
    assert "price_bars.parquet" in capsys.readouterr().err
