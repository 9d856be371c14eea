from datetime import date

import pytest

from tarmac.__main__ import parse_arguments, run
from tests.support import collect_rows


def run_cli(spark, output_path, *arguments):
    options = vars(parse_arguments([*arguments, "--output", str(output_path)]))
    assert options.pop("master") is None
    run(spark, **options)
    return collect_rows(spark.read.parquet(str(output_path)))


def test_forwards_options_to_entry_point(spark, folders, tmp_path):
    date_args = ["--first-day", "2024-03-10", "--last-day", "2024-03-10"]
    gaps = run_cli(
        spark, tmp_path / "gaps", "schedule_gaps", folders["messy"], *date_args
    )
    assert {row.flight_date for row in gaps} == {date(2024, 3, 10)}


def test_report_reads_rows_stored_by_previous_job(spark, folders, tmp_path):
    store_args = [folders["messy"], "--store-dir", str(tmp_path / "store")]
    admitted_codes = {
        row.flight_code
        for row in run_cli(spark, tmp_path / "verdicts", "admit_flights", *store_args)
    } - {None}
    audited_codes = {
        row.flight_code
        for row in run_cli(
            spark, tmp_path / "audit", "flight_weekday_audit", *store_args
        )
    }
    assert admitted_codes and admitted_codes < audited_codes


def test_help_lists_entry_points(capsys):
    with pytest.raises(SystemExit):
        parse_arguments(["--help"])
    assert "find_seat_pairs" in capsys.readouterr().out
