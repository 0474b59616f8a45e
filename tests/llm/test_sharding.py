import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.sharding import assign_shards, write_shards
from tallyhouse.session import setting
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sorted_rows,
    make_documents,
    read_stored_rows,
    make_table,
    with_conflicting_columns,
)

SOURCES = (
    ["hot"] * 1500
    + ["books"] * 700
    + [None] * 230
    + [""] * 33
    + [f"site{n}" for n in range(40)]
)


@pytest.fixture(scope="module")
def corpus(spark):
    return make_table(
        spark,
        "documents",
        [(n, "text", "xx", source, 4) for n, source in enumerate(SOURCES)],
    )


def test_shard_order_matches_global_sort(corpus):
    hashed_rows = corpus.select(
        "doc_id", *(F.xxhash64(F.lit(9), name) for name in ("source", "doc_id"))
    ).collect()
    sizes = Counter(row[1] for row in hashed_rows)
    ranks = Counter()
    sort_keys = []
    for doc_id, stratum, _ in sorted(hashed_rows, key=lambda row: row[2] % 2**64):
        sort_keys.append(
            (
                (ranks[stratum] + (stratum % 2**64 >> 11) / 2**53) / sizes[stratum],
                doc_id,
            )
        )
        ranks[stratum] += 1
    actual = (
        assign_shards(corpus.repartition(5), 7, seed=9)
        .orderBy("shard", "slot")
        .collect()
    )
    assert [row.doc_id for row in actual] == [doc_id for _, doc_id in sorted(sort_keys)]


def test_shards_are_stratified_by_source_and_written_in_slot_order(corpus, tmp_path):
    write_shards(assign_shards(corpus, 7), str(tmp_path / "out"))
    shards = [
        pq.ParquetFile(file).read()
        for file in (tmp_path / "out").glob("shard=*/*.parquet")
    ]
    assert sorted(map(len, shards)) == [357] * 3 + [358] * 4
    for shard in shards:
        assert shard["slot"].to_pylist() == list(range(len(shard)))
        source_counts = Counter(shard["source"].to_pylist())
        assert all(
            abs(source_counts[source] - size / 7) < 3
            for source, size in Counter(SOURCES).items()
        )


def test_large_shard_is_written_by_multiple_tasks(spark, corpus, tmp_path):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        write_shards(assign_shards(corpus, 1), str(tmp_path / "out"))
    parts = [
        pq.ParquetFile(file).read()
        for file in sorted((tmp_path / "out").glob("shard=0/*.parquet"))
    ]
    assert [slot for part in parts for slot in part["slot"].to_pylist()] == list(
        range(len(SOURCES))
    )
    assert max(map(len, parts)) < len(SOURCES) / 4


def test_shard_assignment_with_null_ids_is_independent_of_input_order(spark, tmp_path):
    docs_df = make_documents(spark, [(None, f"text {n}") for n in range(200)]).coalesce(
        1
    )
    for name, order in ("rising", F.asc), ("falling", F.desc):
        docs_df.sortWithinPartitions(order("text")).write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
    ascending_df, descending_df = (
        queries.shard_assignment(spark, f"{tmp_path}/{name}")
        for name in ("rising", "falling")
    )
    assert sorted_rows(ascending_df.collect()) == sorted_rows(descending_df.collect())


def test_handles_edge_case_rows_and_more_shards_than_rows(spark):
    docs_df = with_conflicting_columns(make_documents(spark, EDGE_CASE_TEXTS))
    assigned_df = assign_shards(docs_df, 16)
    assert sorted_rows(assigned_df.drop("shard", "slot").collect()) == sorted_rows(
        docs_df.drop("shard", "slot").collect()
    )
    assignments = {(row.shard, row.slot) for row in assigned_df.collect()}
    assert len(assignments) == len(EDGE_CASE_TEXTS) and assignments < {
        (shard, 0) for shard in range(16)
    }
    assert assign_shards(make_documents(spark, []), 16).collect() == []


def test_shard_assignment_query_assigns_every_document(spark, data_dir):
    rows = queries.shard_assignment(spark, data_dir).collect()
    docs = [
        (n, text.encode())
        for n, text in read_stored_rows(data_dir, "documents", "doc_id", "text")
    ]
    assert sorted_rows(row[:4] for row in rows) == sorted_rows(
        (n, len(text) + 1, zlib.crc32(text), "rows") for n, text in docs
    )
    sizes = Counter(row.shard for row in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert {(row.shard, row.slot) for row in rows} == {
        (shard, n) for shard in range(16) for n in range(sizes[shard])
    }
