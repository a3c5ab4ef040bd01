"""Tests for the command-line interface."""

from datetime import datetime

import pytest

from creditloom import cli
from creditloom.plans import labels
from tests.support import collect_sorted_rows


@pytest.fixture(autouse=True)
def the_test_session(spark, monkeypatch, caplog):
    monkeypatch.setattr(cli, "start_session", lambda *_: spark)
    caplog.set_level("WARNING", "creditloom")


def test_saves_result_as_parquet(spark, sample_book, tmp_path):
    cli.main(
        [
            "fpd_label",
            sample_book,
            "--as-of",
            "2023-01-01",
            "--save",
            f"{tmp_path}/saved",
        ]
    )
    expected_df = labels.fpd_label(spark, sample_book, as_of=datetime(2023, 1, 1))
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/saved")
    ) == collect_sorted_rows(expected_df)


def test_prints_result_to_stdout(sample_book, capsys):
    cli.main(
        ["grace_period_sensitivity", sample_book, "--grace-periods", "5", "10", "60"]
    )
    assert "|60 " in capsys.readouterr().out


def test_missing_table_exits_with_error(tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["fpd_label", str(tmp_path)])
    assert "lacks the table loan_installments" in capsys.readouterr().err


def test_save_rejects_existing_directory(sample_book, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["fpd_label", sample_book, "--save", str(tmp_path)])
    assert "exists already" in capsys.readouterr().err


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.discover_jobs())
