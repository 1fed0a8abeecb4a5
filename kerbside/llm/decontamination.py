"""Benchmark decontamination using spaced seeds, implemented with DataFrame operations only.

A document overlaps a benchmark item when enough tokens in a window match position by position, so
a passage is still detected after some of its words are replaced. A seed hashes only the tokens at
a mask's 1 positions. Documents and items are joined on their seeds, and each candidate is verified
against the surrounding tokens. The corpus is scanned once and its text is never shuffled.

Tokens are lowercased runs of letters and digits, so punctuation and formatting are ignored. An item
with fewer tokens than the match threshold must appear in full. An item shorter than every mask is
indistinguishable from a chance match and never matches; neither do null or empty texts. A passage
shared by several items is attributed to the smallest ``item_id``. Duplicate rows each get their
document's result. Only the ID and ``text`` columns are read.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    expr,
    least,
    lit,
    lower,
    regexp_extract_all,
    size,
    struct,
    transform,
    xxhash64,
)

from kerbside.llm.documents import (
    document_key,
    text_or_empty,
    join_decisions,
    exclude_documents,
)
from kerbside.llm.skew import join_skewed
from kerbside.sources.scratch import materialize_and_clean_up, materialize
from kerbside.sources.sizing import Measured

_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Size, in 64-bit words, of the bitmap prefilter used when the index is too large to broadcast.
_BITMAP_WORDS = 1 << 21


@dataclass(frozen=True)
class OverlapSettings:
    """An overlap requires ``matches`` equal tokens within ``window`` positions (at most 32).

    The default masks are lossless: for any 3 mismatches in 16 tokens, some seed avoids them all.
    """

    window: int = 16
    matches: int = 13
    masks: tuple[str, ...] = ("1110111", "111010000011")

    @property
    def reach(self) -> int:
        """Maximum offset of a seed from the start of a window that contains it."""
        return self.window - min(map(len, self.masks))


def find_overlaps(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    settings: OverlapSettings = OverlapSettings(),
) -> DataFrame:
    """Return ``(doc_id, item_id, first_token, n_tokens, item_first_token)`` per aligned passage."""
    overlaps = materialize_and_clean_up(
        documents_df.sparkSession,
        lambda: _compute_overlaps(documents_df, benchmark_df, settings),
    )
    return overlaps.frame.select("document.doc_id", *overlaps.frame.columns[1:])


def flag_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    settings: OverlapSettings = OverlapSettings(),
) -> DataFrame:
    """Return ``(doc_id, contaminated, n_items, longest_overlap)`` per row; lengths are in tokens."""

    def summarize_overlaps() -> DataFrame:
        by_document = _compute_overlaps(documents_df, benchmark_df, settings).groupBy(
            "document"
        )
        return by_document.agg(
            count_distinct(struct("item_id")).alias("n_items"),
            F.max("n_tokens").alias("longest_overlap"),
        )

    metric_cols = ["n_items", "longest_overlap"]
    return (
        join_decisions(
            documents_df,
            materialize_and_clean_up(documents_df.sparkSession, summarize_overlaps),
        )
        .selectExpr("row.doc_id", "n_items IS NOT NULL AS contaminated", *metric_cols)
        .fillna(0, metric_cols)
    )


def drop_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    settings: OverlapSettings = OverlapSettings(),
) -> DataFrame:
    """Drop documents that overlap any benchmark item, preserving all columns."""

    def find_contaminated_keys() -> DataFrame:
        return (
            _compute_overlaps(documents_df, benchmark_df, settings)
            .select("document")
            .distinct()
        )

    return exclude_documents(
        documents_df,
        materialize_and_clean_up(documents_df.sparkSession, find_contaminated_keys),
    )


def _compute_overlaps(
    documents_df: DataFrame, benchmark_df: DataFrame, settings: OverlapSettings
) -> DataFrame:
    seed_index = materialize(
        _generate_seeds(benchmark_df, col("item_id"), settings)
        .groupBy(
            "seed",
            _seed_context(settings).alias("item_context"),
            least(size("tokens"), lit(settings.matches)).alias("needed"),
        )
        .agg(F.min(struct("owner", "at")).alias("item"))
    )
    seeds_df = _generate_seeds(documents_df, document_key(), settings)
    if seed_index.fits_broadcast:
        candidates_df = seeds_df.join(seed_index.for_join(), "seed").withColumn(
            "context", _seed_context(settings)
        )
    else:
        prefiltered_df = (
            _prefilter_seeds(seeds_df, seed_index)
            .withColumn("context", _seed_context(settings))
            .drop("tokens")
        )
        candidates_df = join_skewed(
            materialize(prefiltered_df).frame, seed_index, "seed"
        )

    # Bit i of these bitmasks corresponds to position i of the context.
    match_bits_template = """aggregate(reverse(zip_with(context, item_context, (a, b) -> if(a = b, 1L, 0L))),
        0L, (bits, bit) -> bits << 1 | bit, agreeing -> {})"""
    window_masks = [
        ((1 << settings.window) - 1) << start for start in range(settings.reach + 1)
    ]
    verified_bits_sql = " | ".join(
        f"if(bit_count(agreeing & {window_mask}L) >= needed, agreeing & {window_mask}L, 0L)"
        for window_mask in window_masks
    )
    matched_sql = f"explode(array_remove(array({match_bits_template.format(verified_bits_sql)}), 0L)) AS matched"
    span_start = F.min(
        expr(f"at - {settings.reach} + bit_count((matched & -matched) - 1)")
    )
    span_end = F.max(expr(f"at - {settings.reach} + length(bin(matched))"))
    return (
        candidates_df.selectExpr("owner", "at", "item", matched_sql)
        .groupBy(
            col("owner").alias("document"),
            col("item.owner").alias("item_id"),
            expr("at - item.at AS shift"),
        )
        .agg(span_start.alias("first_token"), (span_end - span_start).alias("n_tokens"))
        .withColumn("item_first_token", expr("first_token - shift"))
        .drop("shift")
    )


def _generate_seeds(
    texts_df: DataFrame, owner_key: Column, settings: OverlapSettings
) -> DataFrame:
    """Return ``(owner, tokens, at, seed)`` for each mask at each token position where it fits."""

    def build_seed_sql(mask_index: int, mask: str) -> str:
        masked_tokens_sql = ", ".join(
            f"tokens[at + {i}]" for i, bit in enumerate(mask) if bit == "1"
        )
        return f"if(at + {len(mask)} <= size(tokens), xxhash64({mask_index}, {masked_tokens_sql}), NULL)"

    tokens = regexp_extract_all(lower(text_or_empty()), lit(_TOKEN_PATTERN), 0)
    token_hashes = transform(tokens, lambda token: xxhash64(token))
    seeds_sql = ", ".join(
        build_seed_sql(mask_index, mask)
        for mask_index, mask in enumerate(settings.masks)
    )
    return (
        texts_df.select(owner_key.alias("owner"), token_hashes.alias("tokens"))
        .selectExpr("*", "explode(sequence(0, size(tokens))) AS at")
        .selectExpr("*", f"explode(array({seeds_sql})) AS seed")
        .where("seed IS NOT NULL")
    )


def _seed_context(settings: OverlapSettings) -> Column:
    """Return the tokens of all windows that can contain the seed at ``at``, padded with nulls."""
    offsets = range(-settings.reach, settings.window)
    return expr(
        f"array({', '.join(f'get(tokens, at + {offset})' for offset in offsets)})"
    )


def _prefilter_seeds(seeds_df: DataFrame, seed_index: Measured) -> DataFrame:
    """Drop most seeds missing from the index using a fixed-size bitmap, with no false negatives."""
    word_index = expr(f"pmod(seed >> 6, {_BITMAP_WORDS}) AS word")
    bit_mask_sql = "shiftleft(1L, int(seed & 63))"
    bitmap_df = seed_index.frame.groupBy(word_index).agg(
        expr(f"bit_or({bit_mask_sql}) AS bits")
    )
    joined_df = seeds_df.select("*", word_index).join(broadcast(bitmap_df), "word")
    return joined_df.where(f"bits & {bit_mask_sql} != 0").drop("word", "bits")
