"""Queries that run each operator with production settings on a full table in a data directory.

The directory contains ``documents (doc_id, text, lang, source, n_chars)``, ``labels (doc_id,
quality, toxic)``, ``benchmark (item_id, text)`` and ``pages (page_id, url, html)``. Queries that
write files accept an ``output`` path, which defaults to scratch space.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from kerbside.llm import quality_rules, warc
from kerbside.llm.decontamination import flag_contaminated
from kerbside.llm.documents import read_corpus_table
from kerbside.llm.html_extraction import extract_main_text
from kerbside.llm.line_dedup import dedup_lines
from kerbside.llm.near_dedup import NearDedupSettings, find_near_duplicates
from kerbside.llm.packing import split_into_pieces, assign_pieces_to_sequences
from kerbside.llm.quality_classifier import score_quality
from kerbside.llm.supervision import held_out
from kerbside.llm.token_files import read_token_files, write_token_files
from kerbside.llm.tokenizing import Vocabulary, tokenize
from kerbside.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from kerbside.sources.scratch import new_scratch_path


def _training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").where(~held_out())


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the held-out split."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return fit_toxicity(documents, _training_labels(spark, data_dir))


def compute_piece_placements(documents: DataFrame) -> DataFrame:
    """Return each piece's sequence and offset, replacing its token ids with a checksum."""
    pieces = split_into_pieces(
        tokenize(documents, Vocabulary.load("word_bpe_49k.json", end_id=0))
    )
    return assign_pieces_to_sequences(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with near-duplicates of earlier lines in the corpus removed."""
    return dedup_lines(read_corpus_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, even with some words swapped."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return flag_contaminated(documents, read_corpus_table(spark, data_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the passages that contribute to it."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scores = score_toxicity(documents, train_toxicity_model(spark, data_dir))
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted", "passages"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive pages as ZIP-packaged WARC files, then read them back and return record metadata."""
    output_dir = output or new_scratch_path(spark, "archive")
    warc.write_packages(read_corpus_table(spark, data_dir, "pages"), output_dir)
    records = warc.read_packages(warc.list_committed_packages(spark, output_dir))
    record_metadata = records.withColumn(
        "payload_bytes", length("payload").cast("long")
    ).drop("payload")
    return warc.resolve_revisits(record_metadata, "payload_bytes").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing menus, ads, comments and markup."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return texts.select(
        "page_id", "url", "text", n_chars, "n_blocks", "n_content_blocks"
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each document's metrics, failed rules and whether it passes the standard policy."""
    documents = read_corpus_table(spark, data_dir, "documents")
    metrics = quality_rules.write_quality_metrics(
        documents, output or new_scratch_path(spark, "ledger")
    )
    verdicts = quality_rules.apply_policy(metrics)
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    reason_columns = ["failure_bits", "failed_rules", "policy_version"]
    return verdicts.select(
        "doc_id", *metric_columns, "base_failed", "kept", *reason_columns
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, training without held-out labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scores = score_quality(documents, _training_labels(spark, data_dir))
    return scores.withColumn("held_out", held_out())


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return each piece's placement."""
    return compute_piece_placements(read_corpus_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and flag the ones to keep."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicates(documents, NearDedupSettings(shingle_words=4))


def stored_token_ids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all token ids to compressed files, then read them back and return their checksums."""
    output_dir = output or new_scratch_path(spark, "tokens")
    documents = read_corpus_table(spark, data_dir, "documents")
    vocabulary = Vocabulary.load("byte_bpe_50k.json", end_id=2)
    write_token_files(tokenize(documents, vocabulary, id_bytes=2), output_dir)
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )
