"""Tests for loads and merges: stored rows, quarantined rows and failure recovery."""

import json
from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from buzztape import Models
from buzztape.plans import loads, merges
from buzztape.sources.inputs import create_watchlist
from buzztape.sources.landing import land_export_files, land_post_export
from tests.builders import (
    at,
    make_bar,
    day,
    make_export_row,
    make_df,
    make_post,
    values,
    make_vendor_bar,
)
from tests.comparison import assert_same_rows, explain_plan
from tests.outages import stop_after_every_write, stopped_at

CSV_HEADER = "id,title,author,score,num_comments,created_utc,full_link\n"


@pytest.fixture
def landed(spark, tmp_path):
    return lambda *rows: land_post_export(
        make_df(spark, "post_export", rows), str(tmp_path / "landed")
    )


def test_load_posts_adds_metadata_and_quarantines_invalid_rows(warehouse, landed):
    source = landed(
        make_export_row(
            "a", score="12.0", title='$B "or" $A', created_utc="-62135596800"
        ),
        make_export_row(None, score=None, title=None, created_utc="soon"),
        make_export_row("c", score="1.2k"),
        make_export_row("d", num_comments="locked"),
    )
    stored = loads.load_posts(source, warehouse, "options", loaded_at=at(3)).read()
    assert values(
        stored,
        "post_id",
        "subreddit",
        "score",
        "created_utc",
        "tickers_mentioned",
        "ingested_at",
    ) == [
        ("", "options", 0, None, "[]", at(3)),
        ("a", "options", 12, datetime(1, 1, 1, tzinfo=UTC), '["A","B"]', at(3)),
    ]
    provenance = json.loads(values(stored, "raw_json", by="post_id")[1])
    assert provenance == {
        "id": "a",
        "title": '$B "or" $A',
        "score": "12.0",
        "link": "https://forum.example/p",
    }
    rejected = values(
        warehouse.table(loads.REJECTED_POSTS).read(), "id", "score", "reject_reason"
    )
    assert rejected == [("c", "1.2k", "bad_score"), ("d", "1", "bad_num_comments")]


def test_reload_is_idempotent_only_with_same_label(warehouse, landed):
    source = landed(make_export_row("a"))
    for label in ("monday", "monday", None):
        loads.load_posts(source, warehouse, label=label)
    assert warehouse.raw_posts.read().count() == 2
    assert len(list(Path(warehouse.raw_posts.path).iterdir())) == 2


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_load_prices_filters_by_watchlist_and_period(
    spark, warehouse, tmp_path, file_format
):
    vendor_bars = [
        make_vendor_bar("A", "2021-01-01", close=" 12.5", volume="1.5e3", open="NaN"),
        make_vendor_bar("A", "2021-02-01"),
        make_vendor_bar("A", "2020-12-31", close="halted"),
        make_vendor_bar("a", "2021-01-02"),
        make_vendor_bar("B", "2021-01-32"),
        make_vendor_bar("B", "2021-01-05", low="1,5"),
    ]
    source = str(tmp_path / "bars")
    make_df(spark, "price_feed", vendor_bars).write.format(file_format).save(
        source, header=True
    )
    period = (date(2021, 1, 1), date(2021, 2, 1))
    stored = loads.load_prices(
        source,
        warehouse,
        create_watchlist(spark, ["A", "B", "C"]),
        period,
        file_format=file_format,
    )
    assert values(stored.read(), "ticker", "open", "close", "adj_close", "volume") == [
        ("A", None, 12.5, 12.5, 1500)
    ]
    assert values(warehouse.table(loads.REJECTED_BARS).read(), "reject_reason") == [
        "bad_date",
        "bad_low",
    ]


def test_exports_load_exactly_once_despite_failure_after_any_write(
    spark, warehouse, tmp_path
):
    rows = [
        make_export_row("a", score=score, export_file=name)
        for name in "xyz"
        for score in ("2", "2", "bad")
    ]
    source = land_export_files(
        make_df(spark, "post_export", rows), str(tmp_path / "landed")
    )
    assert (
        stop_after_every_write(
            lambda: loads.load_new_exports(source, warehouse, files_per_batch=2)
        )
        == 8
    )
    totals = loads.count_rows_by_export(warehouse)
    assert values(totals, *totals.columns) == [(name, 3, 2, 1, 1, 4) for name in "xyz"]
    assert (
        values(warehouse.table("export_ledger").read(), "rows_loaded", "rows_rejected")
        == [(2, 1)] * 3
    )


def test_loads_only_new_files_regardless_of_file_name(warehouse, tmp_path):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    assert loads.load_new_exports(str(landing_dir), warehouse) == 0
    (landing_dir / "week [1] 100%.csv").write_text(CSV_HEADER + "a,t,u,1,0,0,l\n")
    (landing_dir / "quiet.csv").write_text(CSV_HEADER)
    assert loads.load_new_exports(str(landing_dir), warehouse) == 1
    assert loads.load_new_exports(str(landing_dir), warehouse) == 0
    (landing_dir / "a+later{one}.csv").write_text(CSV_HEADER + "b,t,u,1,0,0,l\n")
    assert loads.load_new_exports(str(landing_dir), warehouse) == 1
    actual = values(loads.count_rows_by_export(warehouse), "export_file", "rows_loaded")
    assert actual == [("a+later{one}.csv", 1), ("week [1] 100%.csv", 1)]


def test_invalid_file_does_not_block_load_and_is_retried_when_modified(
    warehouse, tmp_path
):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    (landing_dir / "a.csv").write_text("id,title\nx,y\n")
    (landing_dir / "b.csv.gz").write_text("made up to look compressed")
    (landing_dir / "c.csv").write_text(CSV_HEADER + "c,t,u,1,0,0,l\ncut,off\n")
    (landing_dir / "d.csv").write_text(
        CSV_HEADER.replace("id,title", "title,id") + "t,d,u,1,0,0,l\n"
    )
    (landing_dir / "e.csv.part").write_text(CSV_HEADER + "e,t,u,1,0,0,l\n")
    assert loads.load_new_exports(str(landing_dir), warehouse, files_per_batch=2) == 2
    ledger = values(
        warehouse.table("export_ledger").read(),
        "problem",
        "rows_loaded",
        by="source_path",
    )
    assert ledger == [("missing_columns", 0), ("damaged_file", 0), (None, 1), (None, 1)]
    rejected = warehouse.table(loads.REJECTED_POSTS).read()
    assert values(rejected, "reject_reason", "malformed_text") == [
        ("malformed_row", "cut,off")
    ]

    (landing_dir / "a.csv").write_text(CSV_HEADER + "a,t,u,1,0,0,l\n")
    assert loads.load_new_exports(str(landing_dir), warehouse) == 1
    assert values(warehouse.raw_posts.read(), "post_id") == ["a", "c", "d"]


def test_multiple_part_files_are_reported_as_one_export(spark, warehouse, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100")
    export = make_df(
        session, "post_export", [make_export_row(str(n % 30)) for n in range(40)]
    ).repartition(4)
    source = land_export_files(export.cache(), str(tmp_path / "landed"))
    assert len(list((tmp_path / "landed").rglob("*.csv"))) > 1
    loads.load_new_exports(source, warehouse)
    assert loads.count_rows_by_export(warehouse).collect() == [
        ("week.csv", 40, 40, 0, 30, 40)
    ]


def test_malformed_bar_is_quarantined_regardless_of_ticker(spark, warehouse, tmp_path):
    (tmp_path / "bars.csv").write_text(
        'ticker,bar_date,open,high,low,close,volume\nB,"2021\nA,2021-03-01,1,1,1,1,1'
    )
    stored = loads.load_prices(
        str(tmp_path / "bars.csv"),
        warehouse,
        create_watchlist(spark, ["A"]),
        file_format="csv",
    )
    assert stored.read().isEmpty()
    assert values(warehouse.table(loads.REJECTED_BARS).read(), "malformed_text") == [
        'B,"2021\nA,2021-03-01,1,1,1,1,1'
    ]


def test_merge_posts_is_idempotent(spark, warehouse, models_of):
    common_fields = {"title": "about $AAA", "author": "writer"}
    merges.seed_current_posts(
        models_of(
            [
                make_post("kept"),
                make_post("same", "X", **common_fields),
                make_post("edited", **common_fields),
            ]
        ),
        warehouse,
    )
    export = make_df(
        spark,
        "post_export",
        [
            make_export_row("same"),
            make_export_row("edited", created_utc=""),
            make_export_row("new"),
        ],
    )
    merged = merges.merge_posts(export, warehouse)
    assert values(
        merged, "post_id", "merge_action", "tickers_mentioned", "post_date"
    ) == [
        ("edited", "updated", '["AAA"]', None),
        ("kept", "kept", "[]", day(0)),
        ("new", "inserted", '["AAA"]', day(0)),
        ("same", "unchanged", '["X"]', day(0)),
    ]
    remerged = merges.merge_posts(export, warehouse)
    assert sorted(remerged.drop("merge_action").collect()) == sorted(
        merged.drop("merge_action").collect()
    )


def test_merge_prices_is_atomic_and_retryable(spark, warehouse, models_of):
    merges.seed_current_prices(
        models_of([], [make_bar("A", 0, 5.0), make_bar("A", 1, 6.0)]), warehouse
    )
    vendor_bars = [
        make_vendor_bar("A", str(day(0)), close="0"),
        make_vendor_bar("A", str(day(1))),
        make_vendor_bar("A", str(day(2))),
    ]
    merge_args = (
        make_df(spark, "price_feed", vendor_bars),
        warehouse,
        create_watchlist(spark, ["A"]),
    )
    with stopped_at(3):
        merges.merge_prices(*merge_args, label="monday")
    assert values(merges.get_current_prices_table(warehouse).read(), "close") == [
        5.0,
        6.0,
    ]
    merged = merges.merge_prices(*merge_args, label="monday")
    actual = values(merged, "close", "replaced_close", "merge_action", by="price_date")
    assert actual == [
        (5.0, None, "kept"),
        (10.0, 6.0, "replaced"),
        (10.0, None, "inserted"),
    ]


def test_merged_tables_give_same_results_without_shuffling_posts(
    spark, warehouse, unruly_folder
):
    models = Models.read(spark, unruly_folder)
    merges.seed_current_posts(models, warehouse)
    merges.seed_current_prices(models, warehouse)
    merged = merges.with_merged_tables(models, warehouse)
    assert_same_rows(merged.staged_posts, models.staged_posts)
    assert_same_rows(merged.signal_days, models.signal_days)
    assert "hashpartitioning(post_id" not in explain_plan(merged.ticker_scorecard)
