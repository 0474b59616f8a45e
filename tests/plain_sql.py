"""Run each query's reference SQL in DuckDB and compare the results with Spark's."""

import os
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import sql
from tallyhouse.plans.catalog import QUERIES
from tallyhouse.sources.inputs import SCHEMAS


class DuckDbReference:
    """An in-process DuckDB database over a data directory that materializes each shared step only once."""

    def __init__(self, data_dir: str):
        self.connection = duckdb.connect()
        self.connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = os.path.join(data_dir, f"{name}.parquet")
            self.connection.read_parquet(
                f"{path}/*.parquet" if os.path.isdir(path) else path
            ).create_view(name)

    def result(self, name: str) -> pa.Table:
        steps, body = sql.resolve_steps_and_body(name)
        for alias, step_sql in steps.items():
            self.connection.execute(f"CREATE TABLE IF NOT EXISTS {alias} AS {step_sql}")
        return self.connection.sql(body).to_arrow_table()


class Comparison:
    """Compares Spark queries with DuckDB. Spark queries run concurrently, as each is too small to use all cores."""

    def __init__(self, spark: SparkSession, data_dir: str, query_names: Iterable[str]):
        self.pool = ThreadPoolExecutor(4)
        self.plain = DuckDbReference(data_dir)
        self.results = {
            name: self.pool.submit(self._run, QUERIES[name], spark, data_dir)
            for name in query_names
        }

    def __enter__(self) -> "Comparison":
        return self

    def __exit__(self, *exc_info) -> None:
        self.pool.shutdown(cancel_futures=True)

    def check(self, name: str) -> None:
        expected = self.plain.result(name)
        assert expected.num_rows, "the comparison would show nothing"
        assert_same_rows(self.results[name].result(), expected)

    @staticmethod
    def _run(query, spark: SparkSession, data_dir: str) -> pa.Table:
        return query(spark, data_dir).toArrow()


def selected_names(request, test_name: str) -> list[str]:
    """Return the `name` parameter of each selected case of a parametrized test."""
    return [
        item.callspec.params["name"]
        for item in request.session.items
        if item.originalname == test_name
    ]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared with a small tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not pa.types.is_floating(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.schema.names:
        if pa.types.is_floating(actual[name].type):
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                rtol=1e-12,
                err_msg=name,
            )
        elif not actual[name].equals(expected[name]):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                pair for pair in row_pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(
                f"{name} differs: {actual_row} instead of {expected_row}"
            )
