"""Persisted tables, stored as directories of numbered commits.

A commit is a regular Spark write to a new directory, and becomes visible once Spark writes its
`_SUCCESS` marker. Nothing is overwritten or deleted, so commits are atomic and idempotent: a failed job
leaves the table unchanged, and repeating a commit number is a no-op. The classes differ only in how
they combine commits into a table.

Old commits can hold live data, so never apply age-based retention inside a table's directory. Only
the `<table>.superseded` directories are safe to delete.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.filesystem import Folder
from tallyhouse.sources.lookup import semi_join, prefilter_by_keys

_COMMIT_DIR_PATTERN = re.compile(r"commit=(\d+)-\w+")


class Table:
    """Base class for persisted tables. Writes commits idempotently and lists the completed ones."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = path
        self.partition_by = list(partition_by)
        self._folder = Folder(spark, path)
        self._finished: set[str] = set()
        self._schema = None

    def commits(self, before: int | None = None) -> dict[int, str]:
        """Map completed commit numbers to their paths in ascending order, optionally only those below `before`."""
        commit_paths = {}
        for name in self._folder.names():
            match = _COMMIT_DIR_PATTERN.match(name)
            if match and (
                name in self._finished or self._folder.has(f"{name}/_SUCCESS")
            ):
                self._finished.add(name)
                commit_paths.setdefault(int(match[1]), f"{self.path}/{name}")
        return {
            number: commit_paths[number]
            for number in sorted(commit_paths)
            if before is None or number < before
        }

    def commit(
        self, df: DataFrame, commit_number: int | None = None, suffix: str = ""
    ) -> str:
        """Write `df` as `commit_number` (by default the next one) unless it exists, and return the commit's path."""
        commit_paths = self.commits()
        commit_number = (
            max(commit_paths, default=-1) + 1
            if commit_number is None
            else commit_number
        )
        path = commit_paths.get(commit_number)
        if path is None:
            path = (
                f"{self.path}/commit={commit_number:08d}-{uuid.uuid4().hex[:8]}{suffix}"
            )
            self._write(df, path)
        self._schema = df.schema
        return path

    def read_commit(self, *commit_numbers: int) -> DataFrame:
        """Read one or more completed commits."""
        commit_paths = self.commits()
        return self._scan([commit_paths[number] for number in commit_numbers])

    def _write(self, df: DataFrame, path: str) -> None:
        writer = self._writer(df).partitionBy(*self.partition_by)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(
            path
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("parquet")

    def _scan(
        self, paths: Sequence[str], keep_commit: bool = False
    ) -> DataFrame | None:
        if not paths:
            return None
        reader = (
            self.spark.read
            if self._schema is None
            else self.spark.read.schema(self._schema)
        )
        df = reader.option("basePath", self.path).parquet(*paths)
        return df if keep_commit else df.drop("commit")


class AppendTable(Table):
    """An append-only table, in which each commit adds rows."""

    def read(self, before: int | None = None) -> DataFrame | None:
        """Read all commits, or only those below `before`. Return None if there are no such commits."""
        return self._scan(list(self.commits(before).values()))


class IndexedTable(AppendTable):
    """An append-only table with an index for looking up a small batch of keys without a full scan.

    Every `FOLD_EVERY` commits, the lookup columns are copied into an index segment, partitioned by hash
    bucket of the key. Segments subsume earlier ones as in a Fenwick tree, so only O(log n) are active.
    A lookup reads the batch's buckets from the active segments, plus any commits not yet indexed.
    """

    FOLD_EVERY = 8
    BUCKETS = 256

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        value_cols: Sequence[str] = (),
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self._columns = [*keys, *value_cols]
        self._bucket = F.pmod(F.xxhash64(*keys), F.lit(self.BUCKETS)).alias("bucket")
        self._folds = AppendTable(spark, f"{path}.index", ["bucket"])

    def lookup(self, batch: DataFrame, before: int) -> DataFrame | None:
        """Return the keys and values matching `batch` in commits below `before`, or None if there are no such commits."""
        candidates = self.candidates(batch, before)
        return None if candidates is None else semi_join(candidates, batch, self.keys)

    def candidates(self, batch: DataFrame, before: int) -> DataFrame | None:
        """Return the rows that `lookup` must scan: the batch's index buckets and any unindexed commits."""
        commit_numbers = list(self.commits(before))
        if not commit_numbers:
            return None
        unindexed = commit_numbers[
            len(commit_numbers) - len(commit_numbers) % self.FOLD_EVERY :
        ]
        dfs = [
            (
                self.read_commit(*unindexed)
                if unindexed
                else self.read_commit(commit_numbers[-1]).limit(0)
            )
        ]
        if segments := list(self._folds_of(commit_numbers)):
            batch_buckets = {
                f"bucket={row.bucket}"
                for row in batch.select(self._bucket).distinct().collect()
            }
            paths = [
                f"{segment}/{name}"
                for segment in segments
                for name in batch_buckets & {*Folder(self.spark, segment).names()}
            ]
            dfs += [self._folds._scan(paths)] if paths else []
        return reduce(DataFrame.union, (df.select(*self._columns) for df in dfs))

    def add_unseen(self, df: DataFrame, commit_number: int) -> None:
        """Commit only the rows whose key does not exist in an earlier commit."""
        candidates = self.candidates(df, commit_number)
        if candidates is not None:
            df = df.join(
                prefilter_by_keys(candidates, df, self.keys), self.keys, "left_anti"
            ).select(*df.columns)
        self.commit(df, commit_number)

    def _folds_of(self, commit_numbers: list[int]) -> Iterator[str]:
        """Yield the paths of the index segments covering all full groups of `FOLD_EVERY` commits, building missing ones."""
        segment_number = len(commit_numbers) // self.FOLD_EVERY
        while segment_number:
            previous_number = segment_number & (segment_number - 1)
            if segment_number not in self._folds.commits():
                segment_rows = self.read_commit(
                    *commit_numbers[
                        previous_number
                        * self.FOLD_EVERY : segment_number
                        * self.FOLD_EVERY
                    ]
                )
                bucketed = segment_rows.select(*self._columns, self._bucket).hint(
                    "rebalance", "bucket"
                )
                self._folds.commit(
                    bucketed.sortWithinPartitions("bucket", *self.keys), segment_number
                )
            yield self._folds.commits()[segment_number]
            segment_number = previous_number


class SnapshotTable(Table):
    """A table in which each commit is a full snapshot that replaces the previous one."""

    def replace(self, df: DataFrame) -> None:
        """Commit `df` and archive all other commits, so any reader of the table's directory sees only this snapshot.

        The previous commit moves to `<table>.superseded` once the new one completes. Partial output from
        failed writes is moved there too.
        """
        try:
            self.commit(df)
        finally:
            current_path = self.current_folder()
            superseded_dir = Folder(self.spark, f"{self.path.rstrip('/')}.superseded")
            for path in {
                f"{self.path}/{name}"
                for name in filter(_COMMIT_DIR_PATTERN.match, self._folder.names())
            }:
                if path != current_path:
                    Folder(self.spark, path).move_into(superseded_dir.make())

    def current_folder(self, before: int | None = None) -> str | None:
        """Return the path of the latest commit, or of the latest one below `before`."""
        return next(reversed(self.commits(before).values()), None)

    def read(self, before: int | None = None) -> DataFrame | None:
        """Read the snapshot in `current_folder`. Return None if there is no such commit."""
        path = self.current_folder(before)
        return self._scan([path] if path else [])


class PartitionedTable(Table):
    """A table with dynamic partition overwrite semantics: each commit replaces only the partitions it has rows for."""

    def __init__(self, spark: SparkSession, path: str, partition_col: str):
        super().__init__(spark, path, [partition_col])

    def read(self) -> DataFrame | None:
        """Read the latest version of each partition. Return None if there are no commits."""
        commit_paths = list(self.commits().values())
        latest_partitions = {}
        for path in commit_paths:
            latest_partitions |= {
                name: f"{path}/{name}"
                for name in Folder(self.spark, path).names()
                if "=" in name
            }
        return self._scan(list(latest_partitions.values()) or commit_paths)


class KeyedTable(Table):
    """A merge-on-read table with one row per key, in which each commit is an upsert.

    An upsert writes only its own rows, and reads select the latest row per key. Every
    `COMPACT_EVERY` commits the table is compacted into a full snapshot, which bounds read amplification.
    """

    COMPACT_EVERY = 16
    _WHOLE = "_whole"

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        super().__init__(spark, path)
        self.keys = list(keys)

    def upsert(self, df: DataFrame, commit_number: int | None = None) -> None:
        """Insert or replace the given rows, which must have distinct keys."""
        live_paths = self._live_folders(commit_number)
        if len(live_paths) < self.COMPACT_EVERY:
            self.commit(df, commit_number)
        else:
            existing = self._scan(live_paths, keep_commit=True)
            merged = self._newest(
                existing.unionByName(df.withColumn("commit", F.lit("new")))
            )
            self.commit(merged.select(*df.columns), commit_number, self._WHOLE)

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame | None:
        """Read the current table, or its state prior to commit `before`. Return None if it did not exist yet.

        If `only` is given, filter to the keys in that DataFrame before merging row versions.
        """
        live_paths = self._live_folders(before)
        versions = self._scan(live_paths, keep_commit=True)
        if versions is None:
            return None
        if only is not None:
            requested_keys = only.select(*self.keys).distinct()
            versions = prefilter_by_keys(versions, requested_keys, self.keys).join(
                requested_keys, self.keys, "left_semi"
            )
        return (
            self._newest(versions) if len(live_paths) > 1 else versions.drop("commit")
        )

    def _live_folders(self, before: int | None) -> list[str]:
        commit_paths = list(self.commits(before).values())
        last_compaction = max(
            (
                index
                for index, path in enumerate(commit_paths)
                if path.endswith(self._WHOLE)
            ),
            default=0,
        )
        return commit_paths[last_compaction:]

    def _newest(self, versions: DataFrame) -> DataFrame:
        value_cols = [
            name for name in versions.columns if name not in (*self.keys, "commit")
        ]
        latest = versions.groupBy(*self.keys).agg(
            F.max_by(F.struct(*value_cols), "commit").alias("newest")
        )
        return latest.select(*self.keys, "newest.*")
