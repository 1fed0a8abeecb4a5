"""Bucketed Parquet folders that can be joined on the bucket key without a shuffle.

Spark stores bucketing metadata only in its catalog, so each folder is temporarily registered as
an external table to write or open it. Dropping the table does not delete the files.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbside.functions.sql_text import identifier, string_literal
from kerbside.sources.filesystem import Folder


class BucketSpec(NamedTuple):
    key: str
    count: int

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition to one partition per bucket, so a write produces one file per bucket."""
        return df.repartition(self.count, self.key)

    def write(self, repartitioned_df: DataFrame, path: str) -> None:
        spark = repartitioned_df.sparkSession
        with _temporary_catalog_table(spark) as table_name:
            writer = repartitioned_df.write.bucketBy(self.count, self.key).sortBy(
                self.key
            )
            writer.saveAsTable(
                table_name, "parquet", path=Folder(spark, path).qualified_path
            )

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        with _temporary_catalog_table(spark) as table_name:
            spark.sql(
                f"""CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet
                CLUSTERED BY ({identifier(self.key)}) INTO {self.count} BUCKETS
                LOCATION {string_literal(Folder(spark, path).qualified_path)}"""
            )
            return spark.table(table_name)


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"kerbside_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
