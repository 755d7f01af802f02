"""Parquet tables with atomic writes.

Every write goes to a hidden staging directory, which is then renamed to a numbered commit directory::

    lag_analysis/0000000001.replace.5f2c.../part-*.parquet
    lag_analysis/0000000002.upsert.refresh-2/part=2022-06/part-*.parquet

Commits are immutable, so an interrupted job leaves the previous snapshot intact and a reader's files
remain available until they are expired. A write may carry a label as an idempotency key: repeating a
label is a no-op, so retried loads and micro-batches are applied exactly once. A table supports one
writer at a time and requires a file system with atomic directory renames.
"""

import re
from collections.abc import Collection, Sequence
from datetime import date
from functools import lru_cache, reduce
from itertools import chain, takewhile
from typing import NamedTuple, Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from buzztape.sources import folders
from buzztape.sources.partitions import SINGLE_PARTITION

# Number of upsert commits that may accumulate before the affected partitions are compacted.
MAX_PENDING_UPSERTS = 16
DELETED_COLUMN = "_deleted"

_DEFAULT_PARTITION = "part=none"
_LABEL_PATTERN = re.compile(r"[A-Za-z0-9_-]+")
_COMMIT_PATTERN = re.compile(
    rf"(\d{{10}})\.(append|replace|upsert|fold)\.({_LABEL_PATTERN.pattern})(?:\.([\d-]{{10}}))?"
)


class Commit(NamedTuple):
    """A completed write. ``newest_day`` is the latest date its rows cover, if the writer provided it."""

    path: str
    number: int
    mode: str
    label: str
    newest_day: date

    @property
    def is_partitioned(self) -> bool:
        """Whether the commit has a subdirectory per partition. Only upserts and compactions (``fold``) do."""
        return self.mode in ("upsert", "fold")


class Table:
    """A versioned Parquet table. Upserts match rows on ``keys`` using null-safe equality.

    ``partition`` is an expression from ``sources.partitions``. If the table has keys, it must depend only on them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        keys: Sequence[str] = (),
        partition: str = SINGLE_PARTITION,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.partition = partition

    def commits(self) -> list[Commit]:
        """Return all unexpired commits, oldest first."""
        matches = filter(
            None,
            map(
                _COMMIT_PATTERN.fullmatch, folders.list_children(self.spark, self.path)
            ),
        )
        return [
            Commit(
                f"{self.path}/{m[0]}",
                int(m[1]),
                m[2],
                m[3],
                date.fromisoformat(m[4]) if m[4] else date.max,
            )
            for m in matches
        ]

    def has(self, label: str) -> bool:
        """Return whether a write with this label was committed, even if it has since expired."""
        expired = folders.exists(self.spark, f"{self.path}/_expired/{label}")
        return expired or any(commit.label == label for commit in self.commits())

    def last_label(self) -> str:
        """Return the label of the latest non-compaction commit, or an empty string if there is none."""
        return next(
            (
                commit.label
                for commit in reversed(self.commits())
                if commit.mode != "fold"
            ),
            "",
        )

    def layout(self, before: str | None = None) -> dict[Commit, list[str]]:
        """Return the directories in the table's snapshot, grouped by commit, newest first.

        A compaction supersedes all earlier commits, except partitions of earlier compactions that it did not rewrite.
        """
        snapshot, compacted_parts = {}, set()
        for commit in reversed(
            list(takewhile(lambda commit: commit.label != before, self.commits()))
        ):
            if commit.mode == "fold":
                parts = _list_partitions_cached(self.spark, commit.path)
                snapshot[commit] = [
                    f"{commit.path}/{part}"
                    for part in parts
                    if part not in compacted_parts
                ]
                compacted_parts.update([*parts, _DEFAULT_PARTITION])
            elif not compacted_parts:
                snapshot[commit] = self._folders_of(commit)
            if commit.mode == "replace":
                break
        return {commit: paths for commit, paths in snapshot.items() if paths}

    def superseded_folders(self) -> list[str]:
        """Return the commit directories outside the current snapshot, for a retention policy to remove."""
        snapshot = self.layout()
        return [commit.path for commit in self.commits() if commit not in snapshot]

    def read(
        self,
        before: str | None = None,
        since: date | None = None,
        near: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current snapshot. A table with a declared schema and no commits reads as empty.

        ``before`` reads the snapshot preceding the commit with that label, which retries rely on. Two hints
        prune files without opening them: ``since`` skips appends that contain only earlier dates, and
        ``near`` skips partitions that none of the given rows map to.
        """
        snapshot = self.layout(before)
        if self.schema is None and not snapshot:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        schema = self.schema or self._schema_of(next(iter(snapshot.values())))
        if near is not None and any(commit.is_partitioned for commit in snapshot):
            parts = tuple(f"/{part}" for part in self._parts_of(near))
            snapshot = {
                c: [p for p in paths if p.endswith(parts) or not c.is_partitioned]
                for c, paths in snapshot.items()
            }
        snapshot = {
            c: paths
            for c, paths in snapshot.items()
            if paths and c.newest_day >= (since or date.min)
        }
        if not snapshot:
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(null_columns).limit(0)
        if any(commit.mode == "upsert" for commit in snapshot):
            return self._apply_upserts(snapshot, schema)
        return self.spark.read.schema(schema).parquet(*chain(*snapshot.values()))

    def written(self, label: str) -> DataFrame:
        """Return the rows written by the commit with this label, excluding tombstones."""
        commit = {commit.label: commit for commit in self.commits()}[label]
        paths = self._folders_of(commit)
        schema = self.schema or self._schema_of(paths)
        return _drop_tombstones(self._scan(paths, schema)).select(schema.names)

    def stream(self) -> DataFrame:
        """Read an append-only table as a stream. Commits are never split across micro-batches."""
        return self.spark.readStream.schema(self.schema).parquet(
            f"{self.path}/*.append.*"
        )

    def append(
        self, rows: DataFrame, label: str | None = None, newest_day: date | None = None
    ) -> Self:
        """Append rows without checking for existing keys."""
        return self._write(rows, "append", label, newest_day)

    def replace(self, rows: DataFrame, label: str | None = None) -> Self:
        """Replace the table's contents with these rows."""
        return self._write(rows, "replace", label)

    def upsert(
        self,
        rows: DataFrame,
        label: str | None = None,
        delete_where: Column | None = None,
    ) -> Self:
        """Upsert rows by key. Rows matching ``delete_where`` become tombstones that delete the existing rows."""
        if not self.keys:
            raise ValueError(f"the table at {self.path} needs keys for an upsert")
        if sum(
            commit.mode == "upsert" for commit in self.layout()
        ) >= MAX_PENDING_UPSERTS and not self.has(label):
            self.compact()
        is_deleted = F.lit(False) if delete_where is None else delete_where
        return self._write(rows.withColumn(DELETED_COLUMN, is_deleted), "upsert", label)

    def replace_keys(
        self, keys: DataFrame, rows: DataFrame, label: str | None = None
    ) -> Self:
        """Delete ``keys`` and upsert ``rows`` in a single commit."""
        tombstones = keys.select(*self.keys, F.lit(True).alias(DELETED_COLUMN))
        return self.upsert(
            rows.unionByName(tombstones, allowMissingColumns=True),
            label,
            F.col(DELETED_COLUMN),
        )

    def compact(self) -> Self:
        """Rewrite the partitions changed since the last compaction into as few files as their size allows."""
        snapshot = self.layout()
        uncompacted_paths = [
            path
            for commit, paths in snapshot.items()
            if commit.mode != "fold"
            for path in paths
        ]
        if not uncompacted_paths:
            return self
        # Merge the file schemas to preserve loaded columns that the table does not declare.
        merged_schema = (
            self.spark.read.parquet(*chain(*snapshot.values()), mergeSchema=True)
            .drop(DELETED_COLUMN)
            .schema
        )
        changed_rows = self._scan(uncompacted_paths, merged_schema)
        rows = Table(
            self.spark, self.path, merged_schema, self.keys, self.partition
        ).read(near=changed_rows)
        return self._write(rows, "fold", None, parts=self._parts_of(changed_rows))

    def expire(self) -> int:
        """Delete superseded commits written by this process and return the count. Their labels stay reserved."""
        snapshot = self.layout()
        superseded = [
            commit
            for commit in self.commits()
            if commit not in snapshot and folders.is_owned(commit.path)
        ]
        for commit in superseded:
            folders.create(self.spark, f"{self.path}/_expired/{commit.label}")
            folders.remove_own(self.spark, commit.path)
        return len(superseded)

    def new_draft(self) -> str:
        """Return a hidden staging path for a new commit."""
        return f"{self.path}/_draft-{uuid4().hex}"

    def commit(
        self, staging_path: str, mode: str, label: str, newest_day: date | None = None
    ) -> Self:
        """Publish a fully written staging directory as the table's next commit."""
        if not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"a label may hold only letters, digits, '_' and '-', not {label!r}"
            )
        number = max((commit.number for commit in self.commits()), default=0) + 1
        name = f"{number:010d}.{mode}.{label}" + (
            f".{newest_day}" if newest_day else ""
        )
        folders.publish(self.spark, staging_path, f"{self.path}/{name}")
        return self

    def _write(
        self,
        rows: DataFrame,
        mode: str,
        label: str | None,
        newest_day: date | None = None,
        parts: Collection[str] = (),
    ) -> Self:
        self.schema = self.schema or rows.drop(DELETED_COLUMN).schema
        if label is not None and self.has(label):
            return self
        staging_path = self.new_draft()
        if mode in ("append", "replace"):
            rows.write.parquet(staging_path)
        else:
            partitioned_rows = rows.withColumn("part", F.expr(self.partition)).hint(
                "rebalance", "part"
            )
            partitioned_rows.write.partitionBy("part").parquet(staging_path)
            written_parts = _list_partitions(self.spark, staging_path)
            # An empty file marks a partition whose rows were all deleted, or preserves the schema of an empty write.
            for part in set(parts or written_parts or [_DEFAULT_PARTITION]).difference(
                written_parts
            ):
                rows.limit(0).write.parquet(f"{staging_path}/{part}")
        return self.commit(
            staging_path, mode, uuid4().hex if label is None else label, newest_day
        )

    def _folders_of(self, commit: Commit) -> list[str]:
        parts = (
            _list_partitions(self.spark, commit.path) if commit.is_partitioned else []
        )
        return [f"{commit.path}/{part}" for part in parts] or [commit.path]

    def _parts_of(self, rows: DataFrame) -> list[str]:
        return [
            f"part={part}"
            for (part,) in rows.selectExpr(self.partition).distinct().collect()
        ]

    def _schema_of(self, paths: list[str]) -> StructType:
        return self.spark.read.parquet(paths[0]).drop(DELETED_COLUMN).schema

    def _scan(self, paths: list[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(
            StructType([*schema, StructField(DELETED_COLUMN, BooleanType())])
        ).parquet(*paths)

    def _apply_upserts(
        self, snapshot: dict[Commit, list[str]], schema: StructType
    ) -> DataFrame:
        """Merge on read, dropping rows superseded by a later upsert. Only the upserted keys are aggregated."""
        if not self.keys:
            raise ValueError(
                f"the table at {self.path} holds upserts and must be opened with its keys"
            )
        scans = {
            c: self._scan(paths, schema).withColumn("_commit", F.lit(c.number))
            for c, paths in snapshot.items()
        }
        upserts = reduce(
            DataFrame.union,
            [rows for commit, rows in scans.items() if commit.mode == "upsert"],
        )
        latest_upserts = (
            upserts.groupBy(self.keys)
            .agg(F.max("_commit").alias("_last"))
            .alias("touched")
        )
        stored_rows = _drop_tombstones(reduce(DataFrame.union, scans.values())).alias(
            "stored"
        )
        key_conditions = [
            F.col(f"stored.{key}").eqNullSafe(F.col(f"touched.{key}"))
            for key in self.keys
        ]
        is_superseded = [*key_conditions, F.col("_commit") < F.col("_last")]
        return stored_rows.join(latest_upserts, is_superseded, "left_anti").select(
            schema.names
        )


def _list_partitions(spark: SparkSession, folder: str) -> list[str]:
    return [
        name
        for name in folders.list_children(spark, folder)
        if name.startswith("part=")
    ]


# Compaction commits are immutable and uniquely named, so their listings are safe to cache.
_list_partitions_cached = lru_cache(maxsize=2**16)(_list_partitions)


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return rows.where(~F.col(DELETED_COLUMN).eqNullSafe(True))
