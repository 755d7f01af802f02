"""Tests for table storage and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from buzztape.sources import folders
from buzztape.sources import table as table_module
from buzztape.sources.inputs import read_table
from buzztape.sources.scratch import new_scratch_path, temporary_tables
from tests.builders import day, make_df, make_post, values

SCHEMA = "key string, amount int"


@pytest.fixture
def rows(spark):
    return lambda *pairs: make_df(spark, SCHEMA, pairs)


@pytest.fixture
def table(warehouse):
    return warehouse.table("amounts", SCHEMA, ["key"])


def read_rows(table, **options) -> list[tuple]:
    return values(table.read(**options), "key", "amount")


def test_append_accumulates_rows_and_replace_overwrites_them(table, rows):
    assert read_rows(table) == []
    assert read_rows(table.append(rows(("a", 1))).append(rows(("a", 1)))) == [
        ("a", 1),
        ("a", 1),
    ]
    assert read_rows(table.replace(rows(("b", 2)))) == [("b", 2)]
    assert table.superseded_folders() == [commit.path for commit in table.commits()[:2]]


def test_reader_keeps_snapshot_after_replace(table, rows):
    snapshot_df = table.replace(rows(("a", 1))).read()
    table.replace(rows(("b", 2)))
    assert values(snapshot_df, "key") == ["a"]


def test_failed_write_preserves_existing_rows(table, rows, spark):
    table.replace(rows(("a", 1)))
    failing_df = spark.range(4).select(
        F.lit("b").alias("key"), F.raise_error("disk full").cast("int").alias("amount")
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace(failing_df)
    assert read_rows(table) == [("a", 1)]


def test_labeled_writes_are_idempotent(table, rows):
    table.append(rows(("a", 1)), "first").append(rows(("b", 2)), "second").append(
        rows(("c", 3)), "first"
    )
    assert read_rows(table) == [("a", 1), ("b", 2)]
    assert read_rows(table, before="second") == [("a", 1)]
    assert values(table.written("second"), "key") == ["b"]


def test_rejects_path_traversal_in_label(table, rows):
    with pytest.raises(ValueError, match="label"):
        table.append(rows(("a", 1)), "../elsewhere")


def test_upserts_replace_and_delete_by_key_including_null(table, rows, warehouse):
    table.replace(rows(("a", 1), ("a", 2), ("b", 3), (None, 4), ("c", 5)))
    table.upsert(
        rows(("a", 6), (None, 7), ("b", 0), ("d", 8)), delete_where=F.col("amount") == 0
    )
    table.replace_keys(rows(("d", 0), ("c", 0)), rows(("c", 9), ("c", 9), ("b", 1)))
    expected = [(None, 7), ("a", 6), ("b", 1), ("c", 9), ("c", 9)]
    assert read_rows(table) == expected
    assert read_rows(warehouse.table("amounts", keys=["key"])) == expected
    with pytest.raises(ValueError, match="keys"):
        warehouse.table("amounts").read()


def test_pending_upserts_are_compacted_automatically(table, rows, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_PENDING_UPSERTS", 2)
    for amount in range(5):
        table.upsert(rows((f"k{amount % 3}", amount)), f"write-{amount}")
    assert read_rows(table) == [("k0", 3), ("k1", 4), ("k2", 2)]
    assert read_rows(table, before="write-4") == [("k0", 3), ("k1", 1), ("k2", 2)]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_compacted_table_is_readable_as_plain_parquet(spark, table, rows):
    table.replace(rows(("a", 1), ("b", 1))).upsert(
        rows(("a", 0), ("c", 2)), delete_where=F.col("amount") == 0
    )
    layout = table.compact().layout()
    [[data_dir]] = layout.values()
    assert sorted(spark.read.parquet(data_dir).collect()) == [("b", 1), ("c", 2)]
    assert table.compact().layout() == layout


def test_reads_and_rewrites_only_affected_partitions(warehouse, rows):
    def get_partition_files(**options) -> dict[str, str]:
        return {
            Path(file).parent.name: file for file in table.read(**options).inputFiles()
        }

    table = warehouse.table("amounts", SCHEMA, ["key"], "left(key, 1)")
    table.replace(rows(("a1", 1), ("a2", 2), ("b1", 3), ("c1", 4))).compact()
    unchanged_file = get_partition_files()["part=c"]
    table.upsert(rows(("a1", 5))).upsert(rows(("b1", 0)), delete_where=F.lit(True))
    assert set(get_partition_files(near=rows(("a9", 0)))) == {"part=a"}
    assert read_rows(table.compact()) == [("a1", 5), ("a2", 2), ("c1", 4)]
    assert get_partition_files()["part=c"] == unchanged_file


def test_expire_bounds_directory_count_and_preserves_idempotency(
    table, rows, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_PENDING_UPSERTS", 2)
    for amount in range(7):
        table.upsert(rows(("a", amount)), f"write-{amount}").expire()
        assert len(list(Path(table.path).iterdir())) <= 4
    assert read_rows(table.upsert(rows(("a", -1)), "write-0")) == [("a", 6)]


def test_never_deletes_directories_owned_by_other_processes(spark, table, rows):
    external_path = f"{table.path}/0000000001.append.earlier"
    rows(("a", 1)).write.parquet(external_path)
    assert table.replace(rows(("b", 2))).expire() == 0
    with pytest.raises(PermissionError):
        folders.remove_own(spark, external_path)
    assert table.superseded_folders() == [external_path]


def test_temporary_tables_are_deleted_on_context_exit(spark, rows):
    with temporary_tables(spark, "test") as materialize:
        [file] = materialize(rows(("a", 1)).coalesce(1)).inputFiles()
        assert folders.exists(spark, file)
    assert not folders.exists(spark, file)


def test_read_since_skips_older_appends(table, rows):
    table.append(rows(("old", 1)), newest_day=day(0))
    table.append(rows(("new", 1)), newest_day=day(1))
    table.append(rows(("any", 1)))
    assert read_rows(table, since=day(1)) == [("any", 1), ("new", 1)]


def test_read_table_accepts_warehouse_root(spark, warehouse):
    warehouse.raw_posts.append(make_df(spark, "raw_posts", [make_post("a")]))
    assert values(read_table(spark, warehouse.root, "raw_posts"), "post_id") == ["a"]
    with pytest.raises(FileNotFoundError, match="raw_prices"):
        read_table(spark, warehouse.root, "raw_prices")


def mock_cluster_session(conf: dict) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    first_path = new_scratch_path(session, "job")
    second_path = new_scratch_path(session, "job")
    assert first_path.startswith("hdfs:///shared/buzztape/job-")
    assert first_path != second_path


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_cluster_session({}), "job")


def test_local_session_sets_checkpoint_dir_when_unconfigured():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    assert new_scratch_path(
        SimpleNamespace(conf={}, sparkContext=context), "job"
    ).startswith(checkpoint_dirs[-1])
