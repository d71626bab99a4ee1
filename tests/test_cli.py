"""Tests for the command-line interface."""

import pytest

from matchlake.cli import main
from matchlake.plans.directory import PLANS


def test_help_lists_every_plan(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in PLANS)


def test_passes_options_to_plan_and_saves_result(spark, sample_dir, tmp_path):
    output_dir = str(tmp_path / "result")
    main(
        [
            "top_players_by_xg",
            sample_dir,
            "--team",
            "Orvalen Harriers",
            "--count",
            "3",
            "--save",
            output_dir,
            "--format",
            "csv",
        ]
    )
    saved_rows = (
        spark.read.csv(output_dir, header=True).select("place", "team").collect()
    )
    assert saved_rows == [(place, "Orvalen Harriers") for place in "123"]


def test_sql_command_queries_tables_and_views(spark, sample_dir, capsys):
    main(
        [
            "sql",
            sample_dir,
            "SELECT sum(total_shots) = (SELECT count(*) FROM shots) AS agrees FROM player_shooting_stats",
        ]
    )
    assert "|true" in capsys.readouterr().out
