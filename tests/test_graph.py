import random
from collections import defaultdict

import pytest

from tallyhouse.operators import graph
from tallyhouse.sources.scratch import stage
from tests.logs import make_df


@pytest.fixture(scope="module")
def uses():
    """Return a long shuffled client chain and (client, tx) pairs for it, a hot key, a cycle and isolated clients."""
    chain = random.Random(0).sample(range(1000, 2000), 400)
    pairs = [
        (client, 10_000 + edge)
        for edge in range(len(chain) - 1)
        for client in chain[edge : edge + 2]
    ]
    pairs += [(client, 0) for client in range(100, 400)] + [(399, 1), (7, 1)]
    pairs += [
        (10 + node, 50 + (node + offset) % 6) for node in range(6) for offset in (0, 1)
    ]
    return chain, pairs + pairs[:50] + [(1, 90), (1, 90), (2, 91)]


@pytest.fixture(scope="module")
def links(spark, uses):
    rows = [{"client": client, "tx": tx} for client, tx in uses[1]]
    return stage(
        graph.find_shared_tx_links(make_df(spark, rows, "client bigint, tx bigint"))
    )


def test_connected_components(uses, links):
    components = defaultdict(set)
    for row in graph.connected_components(links).collect():
        components[row.group].add(row.client)
    assert sorted(components.values(), key=len) == [
        set(range(10, 16)),
        {7, *range(100, 400)},
        set(uses[0]),
    ]


def test_nearest_sources_match_bfs_from_each_source(spark, uses, links):
    chain, pairs = uses
    sources = [*chain[::14], 1, 10, 12, 150, 120]
    expected = {}
    for source in sources:
        visited, hops = {source}, 0
        while True:
            tx_ids = {tx for client, tx in pairs if client in visited}
            frontier = {client for client, tx in pairs if tx in tx_ids} - visited
            hops = hops + 1
            if not frontier:
                break
            visited |= frontier
            for client in frontier - set(sources):
                expected[client] = min(
                    expected.get(client, (hops, source)), (hops, source)
                )

    sources_df = make_df(
        spark, [{"client": client} for client in sources], "client bigint"
    )
    actual = graph.find_nearest_sources(links, sources_df).collect()
    assert len(actual) == len(expected)
    assert {row.client: (row.hops, row.source) for row in actual} == expected
