"""Helpers for applying vectorized functions to DataFrames in size-bounded slices of each Arrow batch."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tallyhouse.llm.arrays import chunk_by_size

# Intermediate arrays are tens of times larger than the input text. This slice size keeps them in CPU cache.
SLICE_SIZE = 2**19

# Several copies of each batch are held off-heap, and batches of whole documents reach Spark's 64 MB default.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "6m"


def slices(column: pa.Array, size: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield row slices totalling at most `size` bytes or list elements. An oversized row gets its own slice.

    Structs are measured by their first field.
    """
    column = column.field(0) if pa.types.is_struct(column.type) else column
    lengths = (
        column.value_lengths()
        if pa.types.is_list(column.type)
        else pc.binary_length(column)
    )
    return chunk_by_size(lengths.fill_null(0).to_numpy(), size)


def map_column(
    column: Column | str,
    func: Callable[[pa.Array], pa.Array],
    result_ddl: str,
    size: int = SLICE_SIZE,
) -> Column:
    """Apply `func` to slices of a column as an Arrow UDF. It must return one value of type `result_ddl` per row."""
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)
    _set_default_batch_size(SparkSession.active())

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for row_slice in slices(values, size):
                yield func(values[row_slice]).cast(arrow_type)
        _release_memory()

    return F.arrow_udf(apply_to_slices, result_type)(column)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    result_ddl: str,
) -> DataFrame:
    """Apply `func` to each partition's non-empty batches. It must yield column dicts with schema `result_ddl`."""
    schema = DataType.fromDDL(result_ddl)
    arrow_schema = to_arrow_schema(schema)
    _set_default_batch_size(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(filter(len, batches)):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    result_ddl: str,
    slice_by: str = "text",
) -> DataFrame:
    """Like `map_batches`, but apply `func` to one slice at a time. Slices are sized by the `slice_by` column."""
    return map_batches(
        df,
        lambda batches: (
            func(batch[row_slice])
            for batch in batches
            for row_slice in slices(batch[slice_by])
        ),
        result_ddl,
    )


def get_group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the row count. Nulls compare equal."""
    is_boundary = np.zeros(len(batch) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        codes = batch[key].dictionary_encode(null_encoding="encode").indices.to_numpy()
        is_boundary[1:-1] |= codes[1:] != codes[:-1]
    return np.flatnonzero(is_boundary)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no group spans multiple batches. The caller must bound group sizes."""
    pending = None
    for batch in batches:
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        last_group_start = get_group_offsets(combined, keys)[-2]
        if last_group_start:
            yield combined[:last_group_start]
        pending = combined[last_group_start:]
    if pending is not None:
        yield pending


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, wrapping `value` in a single-element array so it is evaluated only once."""
    return F.transform(F.array(value), func)[0]


def with_struct_fields(df: DataFrame, struct: Column, *field_names: str) -> DataFrame:
    """Add the given struct fields as columns, replacing any existing columns with the same names."""
    temp_column = field_names[0]
    return df.withColumn(temp_column, struct).withColumns(
        {name: F.col(temp_column)[name] for name in field_names}
    )


def pack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Pack each row into a `row` struct alongside the given working columns, to avoid name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items())
    )


def unpack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Restore rows packed by `pack_rows`, adding the given columns or replacing those with the same names."""
    row_columns = [
        columns.pop(name.lower(), F.col("row")[name]).alias(name)
        for name in df.schema["row"].dataType.names
    ]
    return df.select(
        *row_columns, *(column.alias(name) for name, column in columns.items())
    )


def _set_default_batch_size(spark: SparkSession) -> None:
    """Set the session's Arrow batch size unless already configured. It must stay set because evaluation is lazy."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def _release_memory() -> None:
    """Release unused Arrow memory. Python workers are reused and would otherwise retain their peak allocation."""
    for pool in pa.default_memory_pool(), pa.system_memory_pool():
        pool.release_unused()
