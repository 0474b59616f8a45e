"""Local Spark session setup and shared session utilities."""

import os
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# In local mode, inputs are small and files are cheap to open, so fixed per-job overhead dominates.
_LOCAL_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.driver.defaultJavaOptions": (
        "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages -Xmn1g"
    ),
}


def local_session(
    cores: int | str = "*", num_partitions: int = 8, driver_memory: str = "8g"
) -> SparkSession:
    """Start or reuse a local session. On a cluster, use the one that spark-submit provides."""
    resource_settings = {
        "spark.driver.memory": driver_memory,
        "spark.sql.shuffle.partitions": num_partitions,
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("tallyhouse")
    return builder.config(map=_LOCAL_SETTINGS | resource_settings).getOrCreate()


def application_session() -> SparkSession:
    """Return the session for a script. Under spark-submit, reuse the running JVM and its cluster settings."""
    return (
        SparkSession.builder.getOrCreate()
        if "PYSPARK_GATEWAY_PORT" in os.environ
        else local_session()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark SQL setting."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value != value:
            spark.conf.set(name, previous_value)


@contextmanager
def many_small_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to list and read thousands of small files per task.

    By default, Spark lists each path in a separate task and assumes a 4 MB open cost per file when packing partitions.
    """
    listing_parallelism = str(4 * spark.sparkContext.defaultParallelism)
    with (
        setting(spark, "spark.sql.files.openCostInBytes", "64k"),
        setting(
            spark,
            "spark.sql.sources.parallelPartitionDiscovery.parallelism",
            listing_parallelism,
        ),
    ):
        yield


def input_bytes(df: DataFrame) -> int:
    """Return the size in bytes of a DataFrame's largest source table or directory, without running a job."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        int(str(sources.apply(index).stats().sizeInBytes()))
        for index in range(sources.size())
    )


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the `uri` of each of a DataFrame's input files. The file list stays in the JVM."""
    spark = df.sparkSession
    input_files = getattr(
        spark._jvm, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray(df._jdf.inputFiles())
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(input_files, string_encoder).toDF(), spark
    ).toDF("uri")


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that it has a known size and needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently. Wait for all to finish, then raise the first failure, if any."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
