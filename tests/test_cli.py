"""Tests for the CLI load commands and named queries."""

from datetime import date

import pytest

from tests.support import collect_rows, write_files
from wattledger.cli import main
from wattledger.registry import QUERIES

FILES = {
    "energy.csv": "site,kwh\nnorth,1.5\nsouth,2,extra\n",
    "usage/a.csv": "usage_id,Date,Model\n1,2026-01-05,m\n",
    "energy_score_data_01_26/chat.csv": "model,score\na/x,1\n",
    "energy_score_data_02_26/chat.csv": "model,score\na/x,2\n",
}


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


@pytest.mark.parametrize(
    ("command", "stored", "n_rows"),
    [
        ("profile {}/energy.csv", "quarantine", 1),
        ("load-energy {}/energy.csv", "energy", 1),
        ("load-usage --root {}", "usage_exports", 1),
        ("load-catalogue --scores {} --month 2026-01 --strict", "score_catalogue", 1),
        ("load-scores --scores {} --month 2026-02", "score_history", 1),
        ("watch-scores --scores {}", "score_history", 2),
    ],
)
def test_load_command_writes_output_table(
    spark, open_store, tmp_path, command, stored, n_rows
):
    input_dir = write_files(tmp_path / "in", FILES)
    args = [arg.format(input_dir) for arg in command.split()]
    assert main([*args, "--output", open_store().path], spark) == 0
    assert open_store().read(stored).count() == n_rows


def test_query_command_writes_result_and_defaults_as_of_to_today(
    spark, open_store, warehouse
):
    args = ["query", "freshness_report", "--warehouse", warehouse("sf0.001")]
    args += ["--output", open_store().path]
    assert main([*args, "--as-of", "2026-01-15"], spark) == 0
    assert collect_rows(open_store().read("freshness_report"), "is_stale") == [(False,)]
    assert main(args, spark) == 0
    assert collect_rows(open_store().read("freshness_report"), "as_of") == [
        (date.today(),)
    ]
    assert main([*args, "--snapshot", "2026-01"], spark) == 1
