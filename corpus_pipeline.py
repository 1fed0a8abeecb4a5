"""Preprocess raw documents into packed training sequences.

Each stage takes the previous stage's output and the directory containing the label and benchmark
tables. Every stage except the last preserves the input schema.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from kerbside.llm.decontamination import drop_contaminated
from kerbside.llm.documents import read_corpus_table
from kerbside.llm.line_dedup import drop_duplicate_lines
from kerbside.llm.near_dedup import drop_near_duplicates
from kerbside.llm.queries import compute_piece_placements, train_toxicity_model
from kerbside.llm.toxicity import drop_toxic
from kerbside.sources.scratch import materialize_and_clean_up


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Documents with null or empty text are kept."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_duplicate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence, and recompute ``n_chars``.

    Documents that lose all their lines are dropped; those that had no lines are kept.
    """
    deduplicated_df = drop_duplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate group, plus documents with no words or no ID."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark passage. Those with null or empty text are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into 2048-token sequences. Null text counts as one EOS token."""
    return compute_piece_placements(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_duplicate_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared checkpoint directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_up(
            spark, partial(stage, spark, docs, sf_dir)
        ).frame
    return docs
