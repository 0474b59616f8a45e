"""Intermediate tables, kept in the shared folder that `spark.checkpoint.dir` names.

A result that is read more than once, or that ends a step of a loop, is written there as Parquet.
That cuts its lineage, outlives any executor, and lets each reader scan only the columns it needs.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import is_local, setting
from tallyhouse.sources.filesystem import Folder

# A table's shuffle files are no longer needed once it is written. Without this setting, Spark keeps
# them until its next garbage collection.
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_staging_scope: ContextVar["Scratch | None"] = ContextVar("staging_scope", default=None)


class Scratch:
    """A uniquely named staging directory, created and exclusively owned by this object.

    It is deleted when its `with` block or the enclosing `staging_scope` exits, or otherwise when the
    Spark application ends.
    """

    def __init__(self, spark: SparkSession):
        scope = _staging_scope.get()
        self.path = f"{scope.path if scope else _shared_root(spark)}/tallyhouse-{uuid.uuid4().hex}"
        self._made = Folder(spark, self.path).make()
        if not scope:
            self._made.file_system.deleteOnExit(self._made.location)

    def stage(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` as Parquet in this directory and return a DataFrame that reads it back."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        with setting(rows.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
            rows.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def stage_counted(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Stage `rows` and count them during the write, which saves one job per iteration in a loop."""
        observation = Observation()
        staged = self.stage(rows.observe(observation, F.count("*").alias("rows")))
        return staged, observation.get["rows"]

    def discard(self) -> None:
        """Delete the staging directory and all tables in it."""
        self._made.file_system.cancelDeleteOnExit(self._made.location)
        self._made.file_system.delete(self._made.location, True)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self.discard()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize `rows` for the lifetime of the enclosing `staging_scope`, or of the application if there is none."""
    return Scratch(rows.sparkSession).stage(rows)


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """Delete everything staged within the block on exit. The block must persist its results elsewhere."""
    with Scratch(spark) as scratch:
        token = _staging_scope.set(scratch)
        try:
            yield
        finally:
            _staging_scope.reset(token)


def _shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _local_root()


@cache
def _local_root() -> str:
    return tempfile.mkdtemp(prefix="tallyhouse-")
