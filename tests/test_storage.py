from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse.session import run_concurrently
from tallyhouse.sources import scratch
from tallyhouse.sources.lookup import (
    BROADCAST_ROWS_SETTING,
    PREFILTER_THRESHOLD_SETTING,
    semi_join,
    prefilter_by_keys,
)
from tallyhouse.sources.tables import (
    AppendTable,
    IndexedTable,
    KeyedTable,
    PartitionedTable,
    SnapshotTable,
)
from tests.logs import make_df

# Disable broadcast joins and lower the AQE thresholds so a few thousand rows fill a partition.
SMALL_CLUSTER_SETTINGS = {
    BROADCAST_ROWS_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
}


def make_key_value_df(spark, *rows):
    return make_df(
        spark,
        [{"key": key, "value": value} for key, value in rows],
        "key bigint, value string",
    )


def collect_pairs(df):
    return sorted(((row.key, row.value) for row in df.collect()), key=str)


def test_commit_is_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "a table"))
    assert table.read() is None
    table.commit(make_key_value_df(spark, (1, "a")), 0)
    table.commit(make_key_value_df(spark, (2, "b")), 2)
    table.commit(make_key_value_df(spark, (3, "c")), 2)
    reopened_table = AppendTable(spark, table.path)
    assert collect_pairs(reopened_table.read()) == [(1, "a"), (2, "b")]
    assert collect_pairs(reopened_table.read(before=2)) == [(1, "a")]


def test_failed_write_preserves_previous_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.commit(make_key_value_df(spark, (1, "old")))
    failing_df = spark.range(8).select(
        F.col("id").alias("key"),
        F.expr("if(id = 7, raise_error('lost'), 'new') AS value"),
    )
    with pytest.raises(PySparkException, match="lost"):
        table.commit(failing_df)
    assert collect_pairs(table.read()) == [(1, "old")]
    table.commit(make_key_value_df(spark, (2, "new")))
    assert collect_pairs(table.read()) == [(2, "new")]


def test_upserts_survive_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.COMPACT_EVERY = 2
    expected = {}
    for changes in (
        {1: "a", None: "n"},
        {1: "b", 2: "b"},
        {2: None, None: "m"},
        {},
        {3: "e"},
    ):
        table.upsert(make_key_value_df(spark, *changes.items()))
        expected |= changes
        assert collect_pairs(table.read()) == sorted(expected.items(), key=str)
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 1
    assert collect_pairs(
        table.read(before=2, only=make_key_value_df(spark, (1, "")))
    ) == [(1, "b")]


def test_commit_overwrites_only_affected_partitions(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), "key")
    table.commit(make_key_value_df(spark, (1, "a"), (2, "b"), (2, "c")))
    table.commit(make_key_value_df(spark, (2, "d"), (3, "e")))
    assert collect_pairs(table.read()) == [(1, "a"), (2, "d"), (3, "e")]


def test_scratch_uses_checkpoint_dir_and_removes_only_its_subdirectory(spark):
    with scratch.Scratch(spark) as scratch_dir:
        assert scratch_dir.stage(spark.range(3)).count() == 3
        scratch_path = Path(scratch_dir.path.removeprefix("file:"))
        assert scratch_path.is_dir()
    assert not scratch_path.exists()
    assert scratch_path.parent.is_dir()
    assert str(scratch_path.parent) in spark.sparkContext.getCheckpointDir()


def test_staging_scope_propagates_to_threads_and_cleans_up(spark):
    with scratch.staging_scope(spark):
        [staged_df] = run_concurrently(spark, lambda: scratch.stage(spark.range(3)))
        staged_file = Path(urlparse(staged_df.inputFiles()[0]).path)
        assert staged_file.exists()
    assert not staged_file.exists()
    assert scratch.stage(spark.range(3)).count() == 3


def test_prefilter_drops_most_unmatched_rows_without_false_negatives(spark):
    session = spark.newSession()
    session.conf.set(PREFILTER_THRESHOLD_SETTING, "0")
    stored_df = session.range(200_000).selectExpr(
        "id % 1000 AS client", "id DIV 2000 AS tx", "id"
    )
    batch_df = session.range(-5, 1000, 5).selectExpr(
        "id AS client", "explode(array(0L, 0L, 99L, 100L)) AS tx"
    )
    matched_df = semi_join(stored_df, batch_df, ["client", "tx"])
    assert prefilter_by_keys(stored_df, batch_df, ["client", "tx"]).count() < 900
    assert sorted(matched_df.collect()) == sorted(
        stored_df.where("client % 5 = 0 AND tx IN (0, 99)").collect()
    )


def test_semi_join_splits_hot_key_despite_downstream_group_by(spark):
    session = spark.newSession()
    for name, value in SMALL_CLUSTER_SETTINGS.items():
        session.conf.set(name, value)
    stored_df = session.range(90_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 7, id) AS client", "xxhash64(id) AS tx"
    )
    matched_df = semi_join(stored_df, session.range(90_000).toDF("client"), ["client"])
    grouped_df = matched_df.groupBy("client", F.spark_partition_id().alias("task")).agg(
        F.count("*").alias("rows"), F.max("tx")
    )
    rows_per_task = grouped_df.toPandas().groupby("task")["rows"].sum()
    assert rows_per_task.sum() == 90_000
    assert rows_per_task.max() < 3 * rows_per_task.median() < 30_000


def test_small_batch_lookup_prunes_buckets(spark, tmp_path):
    table = IndexedTable(spark, str(tmp_path / "table"), ["key"], ["value"])
    table.FOLD_EVERY, table.BUCKETS = 2, 16
    for commit_id in range(7):
        table.commit(
            make_key_value_df(
                spark,
                *(
                    (key, str(commit_id))
                    for key in range(100 * commit_id, 100 * commit_id + 150)
                ),
            ),
            commit_id,
        )

    batch_df = make_key_value_df(spark, (120, ""))
    input_dirs = [
        Path(urlparse(file).path).parent
        for file in table.candidates(batch_df, 7).inputFiles()
    ]
    assert len({path for path in input_dirs if path.name.startswith("bucket=")}) == 2
    assert {
        path.name[:15] for path in input_dirs if path.name.startswith("commit=")
    } == {"commit=00000006"}
    assert collect_pairs(table.lookup(batch_df, 7)) == [(120, "0"), (120, "1")]
    assert collect_pairs(
        table.lookup(make_key_value_df(spark, (620, ""), (-1, "")), 7)
    ) == [(620, "5"), (620, "6")]
    assert collect_pairs(table.lookup(make_key_value_df(spark, (620, "")), 6)) == [
        (620, "5")
    ]
    assert collect_pairs(table.lookup(make_key_value_df(spark), 6)) == []


def test_scratch_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.Scratch(cluster_session)
