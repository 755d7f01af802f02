"""End-to-end CLI tests, from input files to query results. The posts and prices are synthetic."""

import json
from pathlib import Path

import pytest

from buzztape.cli import BAD_INPUT, CHECKS_FAILED, main
from buzztape.plans import merges
from buzztape.queries.catalog import QUERIES
from buzztape.streaming import SpikeAlerts
from tests.builders import at, make_delivery, make_post, values, write_data_folder
from tests.comparison import assert_same_rows


@pytest.fixture
def run(spark, warehouse, monkeypatch):
    """Return a function that runs a CLI command against the test warehouse and Spark session."""
    monkeypatch.setattr("buzztape.cli.build_session", lambda master, settings: spark)
    return lambda command, *args: main([command, warehouse.root, *map(str, args)])


@pytest.fixture
def posts_file(tmp_path):
    path = tmp_path / "posts.csv"
    path.write_text(
        'title,id,author,score,num_comments,created_utc,full_link\n"$GME, again",a,u,5,1,1614600000,l\n'
    )
    return path


@pytest.fixture
def bars_file(tmp_path):
    path = tmp_path / "bars.csv"
    path.write_text(
        "ticker,bar_date,open,high,low,close,volume\nGME,2021-03-01,100,120,90,112.5,7\nX,2021-03-01,1,1,1,1,1\n"
    )
    return path


def test_every_query_is_listed_with_a_description(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_full_run_supports_report_sql_and_query_commands(
    run, spark, posts_file, bars_file, tmp_path, capsys
):
    assert (
        run("run", posts_file, bars_file, "--format", "csv", "--run-id", "first") == 0
    )
    assert "ticker_scorecard: built" in capsys.readouterr().out
    run("report", "top_tickers")
    assert "GME" in capsys.readouterr().out
    run(
        "sql",
        "SELECT best_day_return_pct FROM ticker_scorecard JOIN staged_prices USING (ticker)",
    )
    assert "12.5" in capsys.readouterr().out
    run("query", "signal_days", "--output", tmp_path / "days")
    assert values(spark.read.parquet(str(tmp_path / "days")), "divergence_signal") == [
        "BEARISH_DIVERGENCE"
    ]


@pytest.mark.parametrize("command", ["build", "refresh"])
def test_builds_from_separate_loads_with_custom_rules(
    run, warehouse, posts_file, bars_file, tmp_path, command
):
    (tmp_path / "rules.toml").write_text("spike_mentions = 1")
    run("load-posts", posts_file)
    run(
        "load-prices",
        bars_file,
        "--format",
        "csv",
        "--tickers",
        "X",
        "--period",
        "2021-01-01",
        "2022-01-01",
    )
    run(command, "--rules", tmp_path / "rules.toml")
    assert values(warehouse.raw_prices.read(), "ticker") == ["X"]
    assert values(
        warehouse.mart("ticker_scorecard").read(), "ticker", "total_spikes"
    ) == [("GME", 1)]
    run("publish", "marts")
    assert_same_rows(
        warehouse.spark.newSession().table("marts.ticker_scorecard"),
        warehouse.mart("ticker_scorecard").read(),
    )


def test_load_commands_report_per_load_counts(run, posts_file, capsys):
    run("load-posts", posts_file)
    run("load-posts", posts_file, "--label", "again")
    run("load-exports", posts_file.parent)
    assert capsys.readouterr().out.splitlines() == [
        *["rows loaded: 1, rejected: 0"] * 2,
        "batches loaded: 1",
    ]


def test_failed_check_sets_exit_code(run, tmp_path):
    raw_dir = write_data_folder(
        tmp_path / "raw", raw_posts=[make_post("a", subreddit="pics")]
    )
    assert run("build-checked", "--raw", raw_dir) == CHECKS_FAILED
    assert run("build-checked", "--raw", raw_dir, "--quarantine") == 0


def test_reports_missing_tables_and_columns(run, bars_file, capsys):
    assert run("build") == BAD_INPUT
    assert "no table named raw_posts" in capsys.readouterr().err
    assert run("load-posts", bars_file) == BAD_INPUT
    assert "lack the columns" in capsys.readouterr().err


def test_first_merge_bootstraps_from_raw_history(
    run, warehouse, posts_file, bars_file, tmp_path
):
    raw_dir = write_data_folder(
        tmp_path / "raw", raw_posts=[make_post("old")], watchlist=[("X",)]
    )
    run("merge-posts", posts_file, "--raw", raw_dir)
    run(
        "merge-prices",
        bars_file,
        "--raw",
        raw_dir,
        "--format",
        "csv",
        "--watchlist",
        f"{raw_dir}/watchlist.parquet",
    )
    assert values(merges.get_current_posts_table(warehouse).read(), "post_id") == [
        "a",
        "old",
    ]
    assert values(merges.get_current_prices_table(warehouse).read(), "ticker") == ["X"]
    run("build", "--merged")
    assert values(
        warehouse.mart("ticker_scorecard").read(), "ticker", "total_mentions"
    ) == [("GME", 1)]


def test_json_feed_triggers_spike_alert(run, warehouse, tmp_path, capsys):
    (tmp_path / "feed").mkdir()
    lines = [
        json.dumps(
            make_delivery(n, at(0, n)), default=lambda timestamp: timestamp.isoformat()
        )
        for n in range(10)
    ]
    (tmp_path / "feed" / "part.json").write_text("\n".join(lines))
    run("ingest-feed", tmp_path / "feed", "--feed-format", "json")
    run("follow", "spike_alerts")
    assert values(SpikeAlerts(warehouse).result(), "ticker", "alert_at") == [
        ("AAA", at(0, 9, 1))
    ]
    run("report", "spike_alerts")
    assert "AAA" in capsys.readouterr().out


def test_query_applies_rules_file(run, warehouse, tmp_path):
    write_data_folder(Path(warehouse.root), raw_posts=[make_post("a", "A")])
    (tmp_path / "rules.toml").write_text("spike_mentions = 1")
    run("query", "spike_author_concentration", "--output", tmp_path / "default")
    run(
        "query",
        "spike_author_concentration",
        "--output",
        tmp_path / "changed",
        "--rules",
        tmp_path / "rules.toml",
    )
    assert [
        warehouse.spark.read.parquet(str(tmp_path / name)).count()
        for name in ("default", "changed")
    ] == [0, 1]


def test_loads_can_be_compacted_and_checked(run, posts_file, tmp_path, capsys):
    run("load-posts", posts_file, "--label", "monday")
    run("compact", "--tables", "raw_posts")
    assert capsys.readouterr().out.endswith("append.monday\n")
    for column, exit_code in [
        ("score", 0),
        ("num_comments", CHECKS_FAILED),
        ("votes", BAD_INPUT),
    ]:
        check_config = f'model = "staged_posts", kind = "accepted_values", columns = ["{column}"], values = [5]'
        (tmp_path / "rules.toml").write_text(f"checks = [{{{check_config}}}]")
        assert run("check", "--rules", tmp_path / "rules.toml") == exit_code
