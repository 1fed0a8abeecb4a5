"""Read corpus tables and join per-document decisions back to their documents.

A document is identified by ``(doc_id, text)``. Rows that match on both are the same document and
share every decision; rows with a duplicate or null ID are distinguished by their text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, struct, xxhash64

from kerbside.sources.sizing import Measured
from kerbside.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(column, lit(""))


def document_key() -> Column:
    """Build the ``document`` join key, which is never null and sorts by ID, null IDs first."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("document")


def join_decisions(
    documents_df: DataFrame, decisions: Measured, how: str = "left"
) -> DataFrame:
    """Join documents to a table that has one row per ``document`` key.

    The input columns are nested in the ``row`` struct to avoid column name collisions.
    """
    keyed_df = documents_df.select(struct("*").alias("row"), document_key())
    return keyed_df.join(decisions.for_join(), "document", how)


def exclude_documents(documents_df: DataFrame, rejected_keys: Measured) -> DataFrame:
    """Drop rows whose ``document`` key is in ``rejected_keys``, preserving all columns."""
    return join_decisions(documents_df, rejected_keys, "left_anti").select("row.*")
