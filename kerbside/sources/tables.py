"""Utilities for reading source tables and moving small tables to and from the driver."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbside.errors import ModelTooLargeError
from kerbside.limits import MODEL_ROWS
from kerbside.schema import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, a file or a folder, with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so that Spark knows its size."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_model(
    df: DataFrame, max_rows: int | None = None, what: str = "rows"
) -> list[Row]:
    """Collect a model table to the driver, enforcing a row limit to protect driver memory."""
    max_rows = max_rows or MODEL_ROWS.get(df.sparkSession)
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ModelTooLargeError(f"more than {max_rows} {what}")
    return rows
