"""Fuzzy line deduplication with MinHash, using only DataFrame operations.

Lines are trimmed, lowercased and compared as sets of character shingles. Exact duplicates are
combined before any shuffle. MinHash LSH banding generates near-duplicate candidates, exact Jaccard
similarity verifies them, and union-find groups them into connected components. Each component
keeps its first line, ordered by ``doc_id`` and position. Line text is shuffled only for lines that
share a band.

Blank lines are always kept, and null text stays null. A line shorter than a shingle matches only
exact duplicates. Null ids sort first. Rows with the same id and text are treated as one document
and get the same result. Only ``doc_id`` and ``text`` are read.
"""

import random
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    encode,
    expr,
    lit,
    lower,
    posexplode,
    split,
    struct,
    transform,
    when,
)

from kerbside.llm.documents import document_key, join_decisions
from kerbside.llm.expressions import (
    CHARACTER_BYTES,
    character_shingles,
    projection_barrier,
    trim_whitespace,
)
from kerbside.llm.linking import (
    LinkRule,
    find_connected_components,
    distinct_nodes,
    find_shared_buckets,
)
from kerbside.llm.union_find import with_root
from kerbside.operators.lookup import join_lookup
from kerbside.sources.scratch import materialize_and_clean_up, materialize

_MINHASH_BITS = 24
_PROBES = 8
_SHINGLES_PER_ROW = 4


@dataclass(frozen=True)
class LineDedupSettings:
    """MinHash LSH settings. Default recall is 99.5% at similarity 0.8 and 99.998% at 0.9."""

    shingle_chars: int = 8
    percent: int = 80
    bands: int = 10
    band_rows: int = 4

    def recall_at(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.band_rows) ** self.bands


def duplicate_lines(
    documents: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Return ``(doc_id, line_no, kept_doc_id, kept_line_no)`` per duplicate line (zero-based)."""
    duplicates = materialize_and_clean_up(
        documents.sparkSession, lambda: _compute_duplicates(documents, settings)
    )
    return duplicates.frame.selectExpr(
        "document.doc_id",
        "line_no",
        "kept.document.doc_id AS kept_doc_id",
        "kept.line_no AS kept_line_no",
    )


def dedup_lines(
    documents: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Return ``(doc_id, text, n_lines, n_removed_lines)`` for every row, with deduplicated text."""
    return _with_removals(documents, settings).select(
        "row.doc_id",
        _remaining_text().alias("text"),
        coalesce(array_size(split("row.text", "\n")), lit(0)).alias("n_lines"),
        coalesce(array_size("removed"), lit(0)).alias("n_removed_lines"),
    )


def drop_duplicate_lines(
    documents: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Remove duplicate lines, preserving all columns. Documents that become blank are dropped."""
    deduped_row = col("row").withField("text", _remaining_text())
    return (
        _with_removals(documents, settings)
        .withColumn("row", deduped_row)
        .where(col("removed").isNull() | (trim_whitespace(col("row.text")) != ""))
        .select("row.*")
    )


def _with_removals(documents: DataFrame, settings: LineDedupSettings) -> DataFrame:
    def compute_removals() -> DataFrame:
        by_document = _compute_duplicates(documents, settings).groupBy("document")
        return by_document.agg(collect_set("line_no").alias("removed"))

    return join_decisions(
        documents, materialize_and_clean_up(documents.sparkSession, compute_removals)
    )


def _remaining_text() -> Column:
    remaining_sql = """transform(array(split(row.text, '\\n')), lines -> concat_ws('\\n',
        transform(array_except(sequence(0, size(lines) - 1), removed), at -> lines[at])))[0]"""
    return when(col("removed").isNull(), col("row.text")).otherwise(expr(remaining_sql))


def _compute_duplicates(documents: DataFrame, settings: LineDedupSettings) -> DataFrame:
    """Return ``(document, line_no, kept)`` for every line except the first in its component."""
    rule = LinkRule(
        buckets=lambda bands: bands,
        shingles=lambda line: character_shingles(line, settings.shingle_chars),
        percent=settings.percent,
    )
    lines_df = _explode_lines(documents)
    nodes_df = materialize(_minhash_signatures(lines_df, settings)).frame
    shared_buckets = find_shared_buckets(nodes_df, rule)

    candidates_df = (
        distinct_nodes(shared_buckets).for_join().withColumn("proposed", lit(True))
    )
    node_lookup = materialize(
        nodes_df.join(candidates_df, "node", "left")
        .where("proposed OR copies > 1")
        .select("digest", struct("node", "proposed").alias("entry"), "copies")
    )
    occurrences_df = materialize(
        join_lookup(lines_df, col("digest"), node_lookup, "entry", "place")
        .where(col("entry").isNotNull())
        .selectExpr("place", "entry.node", "if(entry.proposed, line, NULL) AS text")
    ).frame
    texts = materialize(occurrences_df.select("node", "text").dropna().distinct())

    components_df = with_root(
        occurrences_df.drop("text"),
        "node",
        find_connected_components(nodes_df, shared_buckets, texts, rule),
    )
    first_lines_df = components_df.groupBy("root").agg(
        F.min("place").alias("first"), count("*").alias("lines")
    )
    resolved_df = join_lookup(
        components_df, col("root"), materialize(first_lines_df), "kept", "place"
    )
    return resolved_df.where("place != kept").select("place.*", "kept")


def _explode_lines(documents: DataFrame) -> DataFrame:
    """Return ``(place, line, digest)`` for each non-blank line."""
    normalized_lines = transform(
        split("text", "\n"), lambda line: lower(trim_whitespace(line))
    )
    return (
        documents.select(document_key(), "text")
        .select("document", posexplode(normalized_lines).alias("line_no", "line"))
        .where("line != ''")
        .selectExpr(
            "struct(document, line_no) AS place",
            "line",
            "struct(xxhash64(0, line) AS high, xxhash64(1, line) AS low) AS digest",
        )
    )


def _minhash_signatures(lines_df: DataFrame, settings: LineDedupSettings) -> DataFrame:
    """Return ``(node, digest, copies, signature)`` per distinct line; signatures hold band hashes.

    Uses one-permutation MinHash: each shingle is hashed once into a single bin, and each bin keeps
    its minimum. Empty bins are densified from others in a fixed random order (Shrivastava, 2017).
    """
    bins = range(settings.bands * settings.band_rows)
    key_cols = [f"key{slot}" for slot in range(_SHINGLES_PER_ROW)]

    def aggregate_bin_min(bin_id: int) -> Column:
        # XOR clears the high bits only for this bin's keys, which makes them the smallest.
        least_sql = f"least({', '.join(f'{key} ^ {bin_id << _MINHASH_BITS}' for key in key_cols)})"
        min_sql = f"min({least_sql}) FILTER (WHERE hit & shiftleft(1L, {bin_id}) != 0)"
        return expr(
            f"if({min_sql} < {1 << _MINHASH_BITS}, {min_sql}, NULL) AS min{bin_id}"
        )

    def densify_bin(bin_id: int) -> str:
        fallback_bins = random.Random(bin_id).choices(bins, k=_PROBES)
        return f"coalesce({', '.join(f'min{i}' for i in [bin_id, *fallback_bins])}, any_minimum)"

    bin_mask_sql = " | ".join(
        f"shiftleft(1L, int({key} >> {_MINHASH_BITS}))" for key in key_cols
    )
    bin_minima = array(*(f"min{i}" for i in bins))
    band_hashes_sql = ", ".join(
        f"xxhash64({band}, {', '.join(map(densify_bin, bins[band :: settings.bands]))})"
        for band in range(settings.bands)
    )
    return (
        _shingle_keys(lines_df, settings.shingle_chars, len(bins))
        .selectExpr("*", f"{bin_mask_sql} AS hit")
        .groupBy("high", "low")
        .agg(
            expr("count(*) FILTER (WHERE start = 1) AS copies"),
            *map(aggregate_bin_min, bins),
        )
        .withColumn("any_minimum", array_min(bin_minima))
        .selectExpr(
            "monotonically_increasing_id() AS node",
            "struct(high, low) AS digest",
            # The lambda keeps this projection out of a codegen method too large to JIT-compile.
            # The wrapped expression is interpreted, so wrap the cheapest column.
            "transform(array(copies), same -> same)[0] AS copies",
            f"array({band_hashes_sql}) AS signature",
        )
    )


def _shingle_keys(lines_df: DataFrame, shingle_chars: int, n_bins: int) -> DataFrame:
    """Pack each shingle's bin and hash into one key, several per row for faster aggregation."""
    shingle_bytes = CHARACTER_BYTES * shingle_chars
    slots = range(_SHINGLES_PER_ROW)
    last_offset_sql = f"greatest(length(wide) - {shingle_bytes - 1}, 1)"
    offsets_sql = (
        f"sequence(1, {last_offset_sql}, {CHARACTER_BYTES * _SHINGLES_PER_ROW})"
    )

    def hash_shingle(slot: int) -> str:
        offset_sql = f"least(start + {CHARACTER_BYTES * slot}, last)"
        return f"xxhash64(substring(wide, {offset_sql}, {shingle_bytes})) AS hash{slot}"

    def pack_key(slot: int) -> str:
        bin_sql = f"(hash{slot} & {2**32 - 1}) * {n_bins} >> 32"
        return f"{bin_sql} << {_MINHASH_BITS} | hash{slot} >>> {64 - _MINHASH_BITS} AS key{slot}"

    digest_cols = {field: col("digest")[field] for field in ("high", "low")}
    return (
        lines_df.select(
            projection_barrier(**digest_cols, wide=encode("line", "UTF-32"))
        )
        .selectExpr(
            "*", f"{last_offset_sql} AS last", f"explode({offsets_sql}) AS start"
        )
        .selectExpr("*", *map(hash_shingle, slots))
        .selectExpr("high", "low", "start", *map(pack_key, slots))
    )
