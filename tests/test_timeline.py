import random
from operator import itemgetter

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import timeline
from tests.logs import make_df, collect_records

SCHEMA = "key bigint, at bigint, tag bigint, value bigint"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    return [
        {
            "key": rng.choice([1, 1, 1, 2, None, rng.randrange(3, 40)]),
            "at": at,
            "tag": rng.choice([0, 0, rng.randrange(30)]),
            "value": (
                None if 100 < at < 400 else rng.choice([None, rng.randrange(-50, 50)])
            ),
        }
        for at in range(600)
    ]


@pytest.mark.parametrize("within", [(), ("tag",)])
def test_running_aggregates_match_brute_force(spark, either_path, rows, within):
    value = F.col("value")
    aggregates = {
        "number": timeline.count(),
        "sum": timeline.total(value),
        "max": timeline.running_max(value),
        "first": timeline.first(value),
        "previous": timeline.latest(value).before(),
    }
    df = make_df(spark, rows + rows[::5], SCHEMA)
    result_df = timeline.apply_per_key(
        df,
        ["key"],
        ["at"],
        lambda part_df, key_timeline: key_timeline.accumulate(
            part_df, *within, **aggregates
        ),
        distinct=True,
    )

    expected = []
    for row in rows:
        group_key = itemgetter("key", *within)
        window_rows = [
            other
            for other in rows[: row["at"] + 1]
            if group_key(other) == group_key(row)
        ]
        values = [other["value"] for other in window_rows if other["value"] is not None]
        preceding_values = [
            other["value"] for other in window_rows[:-1] if other["value"] is not None
        ]
        first = next(iter(values), None)
        previous = next(reversed(preceding_values), None)
        aggregate_values = (
            len(window_rows),
            sum(values),
            max(values, default=None),
            first,
            previous,
        )
        expected.append(row | dict(zip(aggregates, aggregate_values)))
    assert sorted(collect_records(result_df), key=lambda row: row["at"]) == expected


def test_hot_key_is_split_evenly(spark):
    df = spark.range(1_500_000).selectExpr("if(id % 3 = 0, -1, id) AS key", "id AS at")

    def count_rows_per_group(part_df, key_timeline):
        return part_df.groupBy(*key_timeline.group).count()

    group_sizes_df = timeline.apply_per_key(
        df, ["key"], ["at"], count_rows_per_group, census=df
    )
    max_group_size, total_rows = group_sizes_df.agg(
        F.max("count"), F.sum("count")
    ).first()
    assert total_rows == 1_500_000
    assert max_group_size < 1_500_000 / 8


def test_uniform_distribution_has_no_hot_keys(spark, slicing):
    assert not timeline.find_hot_keys(
        spark.range(2000).selectExpr("id % 20 AS key"), ["key"]
    )


def test_duplicate_rows_count_toward_hot_key_detection(spark, slicing):
    df = spark.range(900).selectExpr("if(id < 300, 0, id) AS key", "0 AS at")
    assert timeline.find_hot_keys(df, ["key"])["key"].to_pylist() == [0]
    assert (
        timeline.accumulate(
            df, ["key"], ["at"], distinct=True, number=timeline.count()
        ).count()
        == 601
    )
