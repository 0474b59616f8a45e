"""Input table schemas, readers and schema validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "payment_feed": (
        "seq bigint, ts timestamp, received_at timestamp, partner_id bigint, "
        "type string, client bigint, tx bigint, amount string"
    ),
    "partner_files": (
        "file_id bigint, partner_id bigint, connection_id bigint, file_seq bigint, "
        "file_name string, landed_at timestamp, content string"
    ),
    "account_exports": (
        "row_id bigint, exported_at timestamp, client bigint, "
        "available string, held string, total string, locked boolean"
    ),
    "balance_inquiries": "inquiry_id bigint, client bigint, as_of timestamp",
    "partners": "partner_id bigint, partner_name string, dispute_window_ms bigint",
    "type_aliases": "spelling string, kind string",
}

# Parquet column types that Spark coerces to the declared types on read.
_TYPE_COERCIONS = {"int": "bigint", "timestamp_ntz": "timestamp"}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<data_dir>/<table_name>.parquet`, a file or a directory, with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_validated_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Like `read_table`, but validate the schema first, so a missing column raises instead of being read as nulls."""
    file_dtypes = spark.read.parquet(f"{data_dir}/{table_name}.parquet").dtypes
    _require_column_names(
        {column: _TYPE_COERCIONS.get(dtype, dtype) for column, dtype in file_dtypes},
        table_name,
    )
    return read_table(spark, data_dir, table_name)


def require_columns(df: DataFrame, table_name: str) -> None:
    """Raise ValueError unless `df` has every column of the named table, each with its declared type."""
    _require_column_names(dict(df.dtypes), table_name)


def _require_column_names(actual_types: dict[str, str], table_name: str) -> None:
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(SCHEMAS[table_name])
    }
    missing_cols = [
        f"{column} {dtype}"
        for column, dtype in expected_types.items()
        if actual_types.get(column) != dtype
    ]
    if missing_cols:
        raise ValueError(f"{table_name} lacks the columns: {', '.join(missing_cols)}")
