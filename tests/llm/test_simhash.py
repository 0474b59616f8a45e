import random
import re

import numpy as np
import pytest
import xxhash

from tallyhouse.llm import queries, simhash
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.hamming_trie import find_spanning_edges
from tallyhouse.session import create_local_df, setting
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sorted_rows,
    make_documents,
    random_text,
    read_stored_rows,
    with_conflicting_columns,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def reference_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    component_by_node = {}
    for root in sorted(fingerprints):
        queue = [root]
        for node in queue:
            if node not in component_by_node:
                component_by_node[node] = root
                node_bits = fingerprints[node]
                queue += [
                    n
                    for n, bits in fingerprints.items()
                    if (bits ^ node_bits).bit_count() <= max_distance
                ]
    return component_by_node


def label_components(edges_df) -> dict[int, int]:
    min_node_by_group = {}
    labels = connected_components(edges_df).orderBy("node").collect()
    return {
        row.node: min_node_by_group.setdefault(row.group, row.node) for row in labels
    }


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


@pytest.mark.parametrize(
    ("max_distance", "task_rows"),
    [(4, 50_000), (4, 60), (0, 50_000), (1, 100), (7, 50_000)],
)
def test_trie_components_match_all_pairs_reference(spark, max_distance, task_rows):
    rng = random.Random(max_distance)
    cluster_center, values = rng.getrandbits(64), [
        0,
        2**64 - 1,
        *(rng.getrandbits(64) for _ in range(40)),
    ]
    for _ in range(500):
        flipped_bits = rng.sample(range(64), max_distance + rng.randrange(2))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    values += [
        cluster_center
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        for _ in range(250)
    ]
    fingerprints = {to_signed_int64(bits): bits for bits in values}

    fingerprints_df = create_local_df(
        spark, [(bits,) for bits in fingerprints], "fingerprint bigint"
    )
    actual = label_components(
        find_spanning_edges(fingerprints_df, max_distance, task_rows)
    )
    assert {n: actual.get(n, n) for n in fingerprints} == reference_components(
        fingerprints, max_distance
    )


def test_dense_cluster_has_bounded_edge_count(spark):
    edges_df = find_spanning_edges(spark.range(2**14).toDF("fingerprint"), 4)
    assert edges_df.count() < 5 * 2**14
    assert label_components(edges_df) == dict.fromkeys(range(2**14), 0)


def test_long_chain_across_small_batches_forms_one_component(spark):
    edges_df = (
        spark.range(3000)
        .selectExpr("id * 7 % 3001 AS a", "(id + 1) * 7 % 3001 AS b")
        .repartition(8)
    )
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "200"):
        assert label_components(edges_df) == dict.fromkeys(range(3001), 0)


def test_handles_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, (None, "one"), (7, random_text("same id", 20))]
    docs_df = with_conflicting_columns(make_documents(spark, texts))
    canonical_ids = {"": 1, random_text("twice", 70): 6, "one": 2**62}
    expected = [
        (n, to_signed_int64(reference_fingerprint(text)), canonical_ids.get(text, n))
        for n, text in texts
    ]
    assert sorted_rows(
        simhash.find_near_duplicate_groups(docs_df).collect()
    ) == sorted_rows(expected)
    canonical_rows = {
        row
        for row in docs_df.collect()
        if row.doc_id == canonical_ids.get(row.text, row.doc_id)
    }
    assert sorted_rows(simhash.drop_near_duplicates(docs_df).collect()) == sorted_rows(
        canonical_rows
    )
    assert simhash.find_near_duplicate_groups(make_documents(spark, [])).collect() == []


def test_near_duplicate_groups_query_matches_brute_force(spark, data_dir):
    fingerprints = {
        n: reference_fingerprint(text)
        for n, text in read_stored_rows(data_dir, "documents", "doc_id", "text")
    }
    components = reference_components(fingerprints, 4)
    assert len(set(components.values())) < len(set(fingerprints.values()))
    expected = [(n, f"{bits:016x}", components[n]) for n, bits in fingerprints.items()]
    assert sorted_rows(
        queries.near_duplicate_groups(spark, data_dir).collect()
    ) == sorted_rows(expected)
