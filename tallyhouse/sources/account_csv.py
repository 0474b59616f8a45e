"""Account exports as CSV files with a header row and amounts as exact decimal strings."""

import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import MONEY_TYPE
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.filesystem import Folder
from tallyhouse.sources.tables import SnapshotTable

# Account file schema, in header order.
COLUMNS = {
    "client": "bigint",
    "available": MONEY_TYPE,
    "held": MONEY_TYPE,
    "total": MONEY_TYPE,
    "locked": "boolean",
}
HEADER_LINE = ",".join(COLUMNS)

# Spark's placeholder for a null value in a partition directory name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def format_accounts(accounts: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the export columns, formatting amounts as plain strings with exactly four decimal places."""
    formatted_cols = [
        (
            F.col(name).cast(MONEY_TYPE).cast("string").alias(name)
            if dtype == MONEY_TYPE
            else name
        )
        for name, dtype in COLUMNS.items()
    ]
    return accounts.select(*formatted_cols, *extra_cols)


class AccountCsv(SnapshotTable):
    """A directory of account exports, in which each export replaces the previous one.

    If `partition_by` names a bigint column, each partition directory contains exactly one file. A row
    with a null `client` is a placeholder: it is not exported, but ensures that its partition's file exists.
    """

    def lines(self) -> DataFrame:
        """Return the raw data lines of the current export, each with its `client`."""
        data_lines = self.spark.read.text(self.current_folder()).filter(
            F.col("value") != HEADER_LINE
        )
        client = F.substring_index("value", ",", 1).cast("bigint")
        return data_lines.select(client.alias("client"), F.col("value").alias("line"))

    def _write(self, df: DataFrame, path: str) -> None:
        """Write the export. On a mounted file system, executors write each partition's file directly.

        On such file systems, Spark's writer spawns several processes per file and then moves the files sequentially.
        Direct writes go to a hidden temporary file that is then renamed, so task retries are idempotent.
        """
        parsed_uri = urlparse(Folder(self.spark, path).uri)
        if not self.partition_by or parsed_uri.scheme != "file":
            super()._write(df, path)
            return
        output_dir = Path(unquote(parsed_uri.path))

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pairs = (
                pair
                for batch in batches
                for pair in zip(batch["name"].to_pylist(), batch["line"].to_pylist())
            )
            for partition, lines in groupby(pairs, lambda pair: pair[0]):
                temp_path = output_dir / partition / f".{uuid.uuid4().hex}"
                temp_path.parent.mkdir(parents=True, exist_ok=True)
                with temp_path.open("w", encoding="utf-8", newline="") as file:
                    file.write(f"{HEADER_LINE}\n")
                    file.writelines(
                        f"{text}\n" for _, text in lines if text is not None
                    )
                temp_path.replace(temp_path.with_name("part-00000.csv"))
            yield from ()

        partition_values = {
            key: F.coalesce(F.col(key).cast("string"), F.lit(_NULL_PARTITION))
            for key in self.partition_by
        }
        partition_path = F.concat_ws(
            "/",
            *(
                F.concat(F.lit(f"{key}="), value)
                for key, value in partition_values.items()
            ),
        )
        line = F.when(F.col("client").isNotNull(), F.array_join(_fields(), ",", ""))
        repartitioned = format_accounts(df, *partition_values).repartition(
            shuffle_partitions(self.spark), *partition_values
        )
        sorted_lines = repartitioned.sortWithinPartitions(
            *partition_values, "client"
        ).select(partition_path.alias("name"), line.alias("line"))
        output_dir.mkdir(parents=True)
        sorted_lines.mapInArrow(write_files, "name string").count()
        (output_dir / "_SUCCESS").touch()

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        formatted = format_accounts(df, *self.partition_by)
        if not self.partition_by:
            return formatted.write.format("csv").option("header", True)

        # Spark writes no file for an empty partition, so emit the header as the first data row.
        header, fields = F.lit(list(COLUMNS)), _fields()
        repartitioned = formatted.repartition(
            shuffle_partitions(self.spark), *self.partition_by
        )
        is_first_row = (
            F.row_number().over(
                Window.partitionBy(*self.partition_by).orderBy("client")
            )
            == 1
        )
        lines = F.array_compact(
            F.array(
                F.when(F.col("first"), header),
                F.when(F.col("client").isNotNull(), fields),
            )
        )
        exploded = repartitioned.withColumn("first", is_first_row).select(
            *self.partition_by, F.explode(lines).alias("line")
        )
        columns = (
            F.col("line")[index].alias(name) for index, name in enumerate(COLUMNS)
        )
        return exploded.select(*self.partition_by, *columns).write.format("csv")

    def _scan(
        self, paths: Sequence[str], keep_commit: bool = False
    ) -> DataFrame | None:
        if not paths:
            return None
        column_types = COLUMNS | dict.fromkeys(self.partition_by, "bigint")
        schema = ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
        return self.spark.read.csv(
            list(paths), schema, header=True, enforceSchema=False, mode="FAILFAST"
        )


def _fields() -> Column:
    return F.array(*(F.col(name).cast("string") for name in COLUMNS))
