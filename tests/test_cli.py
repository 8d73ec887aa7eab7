"""Tests for CLI job execution, option parsing and help output."""

import pandas as pd
import pytest

from leafcast import cli
from tests.support import read_report


@pytest.fixture(autouse=True)
def in_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_help_shows_docstring_for_every_job(capsys):
    for name, job in cli.discover_jobs().items():
        with pytest.raises(SystemExit):
            cli.main([name, "--help"])
        assert job.__doc__.split()[0] in capsys.readouterr().out


def test_passes_options_to_job_and_writes_output(tiny_dir, tmp_path):
    options = ["--crop", "vårkorn", "--pest", "Mjöldagg", "--test-share", "0.5"]
    cli.main(
        [
            "training_set_prepare",
            "--data",
            tiny_dir,
            "--output",
            str(tmp_path),
            *options,
        ]
    )
    is_test_by_series = pd.read_parquet(tmp_path / "training_set_prepare").groupby(
        "series_id"
    )["is_test"]
    assert is_test_by_series.all().sum() == is_test_by_series.ngroups // 2
    assert "lag_kornrost" in read_report(tmp_path, "ranges")


def test_prints_rows_without_output_dir(tiny_dir, capsys):
    cli.main(
        ["severity_week_year_pivot", "--data", tiny_dir, "--years", "[2019, 2021]"]
    )
    header = capsys.readouterr().out.splitlines()[1]
    assert header.replace(" ", "") == "|iso_week|y2019|y2021|"


def test_crop_and_pest_names_are_accent_insensitive(tiny_dir, tmp_path):
    options = ["--crop", "varkorn", "--pest", "MJOLDAGG"]
    cli.main(
        ["gradings_extract", "--data", tiny_dir, "--output", str(tmp_path), *options]
    )
    assert set(pd.read_parquet(tmp_path / "gradings_extract")["groda"].str.lower()) == {
        "vårkorn"
    }


def test_invalid_option_exits_with_error_message(tiny_dir, capsys):
    with pytest.raises(SystemExit):
        cli.main(["training_set_prepare", "--data", tiny_dir, "--pest", "Kornrost"])
    assert "'Kornrost' is not a pest of Höstvete" in capsys.readouterr().err
