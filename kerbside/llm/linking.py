"""Cluster similar texts that share a bucket, without materializing all pairs in any bucket.

First, every member of a bucket is compared with one hub, which connects a cluster of
near-duplicates in linear time. Then only pairs still in different components are considered, in
tiles of bounded size, and only those that pass a lossless filter in the join are fully verified.
The resulting components are identical to those from an all-pairs comparison within each bucket.

Uses only DataFrame operations.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_min,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from kerbside.limits import ROWS_PER_TASK
from kerbside.llm.expressions import projection_barrier
from kerbside.llm.skew import (
    attach,
    coalesce_by_row_count,
    join_salted,
    repartition_for_parallelism,
)
from kerbside.llm.union_find import union_find, with_root
from kerbside.operators.lookup import join_lookup
from kerbside.sources.scratch import materialize
from kerbside.sources.sizing import Measured

_PARITY_WORDS = 16
_TIE_BREAKS = 1 << 16


@dataclass(frozen=True)
class LinkRule:
    """Links two texts if they share a bucket, pass ``near``, and meet the similarity threshold.

    ``buckets`` maps a signature to an array of buckets; ``near`` is an optional predicate on two
    signatures. ``shingles`` returns a text's shingles; ``percent`` is the Jaccard threshold.
    """

    buckets: Callable[[Column], Column]
    shingles: Callable[[Column], Column]
    percent: int
    near: Callable[[Column, Column], Column] | None = None


def find_shared_buckets(nodes_df: DataFrame, rule: LinkRule) -> Measured:
    """Return ``(bucket, node, hub)`` for multi-member buckets, given ``(node, copies, signature)``.

    The hub is the member with the most copies, which is usually the original of the others.
    """
    bucket = explode(rule.buckets(col("signature"))).alias("bucket")
    hub_priority = col("copies") * _TIE_BREAKS + pmod(xxhash64("node"), _TIE_BREAKS)
    members_df = nodes_df.select("node", hub_priority.alias("standing"), bucket)
    hubs = materialize(
        members_df.groupBy("bucket")
        .agg(max_by("node", "standing").alias("hub"), count("*").alias("members"))
        .where("members > 1")
    )
    with_hub_df = join_lookup(
        members_df.select("bucket", "node"), col("bucket"), hubs, "hub", "node"
    )
    return materialize(with_hub_df.where(col("hub").isNotNull()))


def find_connected_components(
    nodes_df: DataFrame, shared: Measured, texts: Measured, rule: LinkRule
) -> Measured:
    """Return components as a ``(node, root)`` forest, given ``(node, text)`` for shared buckets."""
    hub_pairs_df = (
        shared.frame.where("node != hub").selectExpr("hub AS a", "node AS b").distinct()
    )
    hub_pairs_df = coalesce_by_row_count(hub_pairs_df, shared.rows)
    if rule.near:
        signatures = materialize(
            _filter_by_nodes(nodes_df.select("node", "signature"), texts)
        )
        with_signatures_df = attach(
            materialize(hub_pairs_df).frame, "a", signatures, "of_a"
        )
        with_signatures_df = attach(with_signatures_df, "b", signatures, "of_b")
        hub_pairs_df = with_signatures_df.where(
            rule.near(col("of_a"), col("of_b"))
        ).select("a", "b")
    forest = union_find(_verify_pairs(hub_pairs_df, texts, rule))

    members = _multi_component_bucket_members(shared, forest)
    if not members.rows:
        return forest
    sketches = _build_parity_sketches(_filter_by_nodes(texts.frame, members), rule)
    sketches = materialize(
        nodes_df.select("node", "signature").join(sketches.for_join(), "node")
    )
    pairs_df = _pairs_across_components(
        members.frame.join(sketches.for_join(), "node"), rule
    )
    return union_find(_verify_pairs(pairs_df, texts, rule), forest)


def distinct_nodes(table: Measured) -> Measured:
    """Return the distinct ``node`` values in a table."""
    return materialize(
        coalesce_by_row_count(table.frame.select("node").distinct(), table.rows)
    )


def _filter_by_nodes(df: DataFrame, nodes: Measured) -> DataFrame:
    return df.join(distinct_nodes(nodes).for_join(), "node", "left_semi")


def _with_texts(pairs: Measured, texts: Measured) -> DataFrame:
    """Add ``of_a`` and ``of_b``. Texts grow with the corpus, so they are never broadcast."""
    df = pairs.frame
    for side in ("a", "b"):
        side_texts_df = texts.frame.toDF(side, f"of_{side}")
        if pairs.fits_broadcast:
            side_texts_df = side_texts_df.join(pairs.for_join(), side, "left_semi")
        df = join_salted(
            df, texts.bounding(side_texts_df.hint("merge")), side, keys=pairs
        )
    return df


def _verify_pairs(pairs_df: DataFrame, texts: Measured, rule: LinkRule) -> Measured:
    """Return the pairs whose exact Jaccard similarity meets the threshold."""
    candidates = materialize(pairs_df)
    if not candidates.rows:
        return candidates
    with_texts_df = _with_texts(candidates, texts)
    shingles = projection_barrier(
        x=rule.shingles(col("of_a")), y=rule.shingles(col("of_b"))
    )
    is_similar = f"""100L * (size(array_distinct(x)) + size(array_distinct(y)))
        >= {100 + rule.percent}L * size(array_union(x, y))"""
    return materialize(
        with_texts_df.select("a", "b", shingles).where(is_similar).select("a", "b")
    )


def _multi_component_bucket_members(shared: Measured, forest: Measured) -> Measured:
    """Return the members of buckets that span components, with bucket statistics in ``shape``.

    ``main`` is the root of the largest component, and ``strays`` counts the members outside it.
    Two-member buckets are skipped because their only pair has already been compared.
    """
    components_df = with_root(shared.frame.select("bucket", "node"), "node", forest)
    member_count = F.sum("count").alias("members")
    minority_count = (F.sum("count") - F.max("count")).alias("strays")
    stats = struct(
        max_by("root", "count").alias("main"), member_count, minority_count
    ).alias("shape")
    component_sizes_df = components_df.groupBy("bucket", "root").count()
    multi_component_df = (
        component_sizes_df.groupBy("bucket")
        .agg(stats, member_count)
        .where("members > 2 AND shape.strays > 0")
    )
    bucket_stats = materialize(coalesce_by_row_count(multi_component_df, shared.rows))
    with_stats_df = join_lookup(
        components_df, col("bucket"), bucket_stats, "shape", "node"
    )
    return materialize(with_stats_df.where(col("shape").isNotNull()))


def _build_parity_sketches(texts_df: DataFrame, rule: LinkRule) -> Measured:
    """Return each shingle set's size and a parity bitmap in which each shingle flips one bit."""
    shingles_df = repartition_for_parallelism(texts_df, "node").select(
        "node", projection_barrier(all=rule.shingles(col("text")))
    )
    shingle = explode(array_distinct("all")).alias("shingle")
    bit = pmod(F.hash("shingle"), 64 * _PARITY_WORDS).alias("bit")
    bits_df = shingles_df.select("node", shingle).select("node", bit)
    parity = [
        expr(f"bit_xor(if(bit div 64 = {word}, shiftleft(1L, bit), 0L))")
        for word in range(_PARITY_WORDS)
    ]
    sketch_aggs = count("*").alias("size"), array(*parity).alias("parity")
    return materialize(bits_df.groupBy("node").agg(*sketch_aggs))


def _pairs_across_components(members_df: DataFrame, rule: LinkRule) -> DataFrame:
    """Return unique cross-component candidate pairs, with ``a`` outside the largest component."""
    tile_size = max(1, int(ROWS_PER_TASK.get(members_df.sparkSession) ** 0.5))

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        n_blocks, n_other_blocks = (
            ceil(col("shape")[x] / tile_size) for x in (side, other_side)
        )
        return (
            df.withColumn(f"{side}_block", pmod(xxhash64("node"), n_blocks))
            .withColumn(
                f"{other_side}_block", explode(sequence(lit(0), n_other_blocks - 1))
            )
            .drop("shape")
        )

    members_df = members_df.withColumn("stray", col("root") != col("shape.main"))
    minority_df = assign_tiles(members_df.where("stray"), "strays", "members").alias(
        "a"
    )
    all_members_df = assign_tiles(members_df, "members", "strays").alias("b")
    pairs_df = minority_df.join(
        all_members_df, ["bucket", "strays_block", "members_block"]
    )

    # The bitmaps' Hamming distance is a lower bound on the size of the sets' symmetric difference.
    hamming_sql = " + ".join(
        f"bit_count(a.parity[{word}] ^ b.parity[{word}])"
        for word in range(_PARITY_WORDS)
    )
    is_candidate = expr(
        f"""a.root != b.root AND (NOT b.stray OR a.node < b.node)
        AND {100 + rule.percent} * ({hamming_sql}) <= {100 - rule.percent} * (a.size + b.size)"""
    )
    signatures = col("a.signature"), col("b.signature")
    if rule.near:
        is_candidate &= rule.near(*signatures)
    first_shared_bucket = array_min(array_intersect(*map(rule.buckets, signatures)))
    unique_pairs_df = pairs_df.where(
        is_candidate & (col("bucket") == first_shared_bucket)
    )
    return unique_pairs_df.selectExpr("a.node AS a", "b.node AS b")
