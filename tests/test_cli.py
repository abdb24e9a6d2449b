"""Tests for the CLI and shared directory resolution."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import assert_same_rows, collect_sorted_rows
from tickerloom import cli, workspace
from tickerloom.jobs import JOBS
from tickerloom.operators.panel import PanelSettings
from tickerloom.plans import returns
from tickerloom.plans.explore import read_table


@pytest.mark.parametrize("command", [[], *([name] for name in JOBS)])
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([*command, "--help"])
    assert exc_info.value.code == 0 and "usage: tickerloom" in capsys.readouterr().out


def test_readme_lists_every_command():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"| `{name}` |" not in readme] == []


def test_options_are_passed_to_job_and_settings(
    spark, awkward_market, target, tmp_path, capsys
):
    added_price_arg = "FLAT,2011-12-30,15"
    path_args = ["--source", awkward_market, "--target", target]
    cli.main(
        [
            "monthly_returns",
            *path_args,
            "--max-gap",
            "0",
            "--added-prices",
            added_price_arg,
        ]
    )
    assert "|symbol" in capsys.readouterr().out
    settings = PanelSettings(
        max_gap=0, added_prices=(cli.added_price(added_price_arg),)
    )
    expected_df = returns.monthly_returns(spark, awkward_market, settings=settings)
    assert_same_rows(read_table(spark, target, "monthly_returns"), expected_df)

    options_file = tmp_path / "options.txt"
    options_file.write_text(
        "--statement\nSELECT min(ret) AS worst FROM monthly_returns WHERE symbol = 'FLAT'"
    )
    cli.main(
        [
            "run_sql",
            "--database",
            target,
            f"@{options_file}",
            "--output",
            str(tmp_path / "answer"),
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "answer"))) == [
        (-0.5,)
    ]


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in workspace.new_scratch_path(spark)


def test_cluster_session_requires_shared_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(cluster_session)


def test_local_session_falls_back_to_temp_dir():
    checkpoint_dirs = [None]
    sc = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    assert Path(
        workspace.get_shared_dir(SimpleNamespace(conf={}, sparkContext=sc))
    ).is_dir()
