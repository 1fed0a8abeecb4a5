"""Sequence packing for tokenized documents, splitting only those longer than one sequence.

Spark computes a histogram of piece lengths, and the packing plan is built from that alone. Each
piece is then assigned a slot by its rank among pieces of the same length. Ranks are ordered by
``doc_id`` and piece index, so the result is independent of partitioning. Token ids only need to be
shuffled when sequences are assembled.

Every row is packed, including duplicate rows and null ids. An empty table yields no pieces.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, collect_list, expr, sort_array, struct

from kerbside.llm.packing_plan import PackingPattern, plan_patterns
from kerbside.llm.skew import get_shuffle_partitions
from kerbside.llm.tokenizing import get_id_dtype
from kerbside.operators.ranking import with_position
from kerbside.sources.scratch import materialize
from kerbside.sources.tables import create_local_dataframe

CAPACITY = 2048


def split_into_pieces(tokenized: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Split ``(doc_id, ids)`` into ``(doc_id, piece, start, length, ids)``, full pieces first."""
    id_bytes = get_id_dtype(tokenized).itemsize
    piece_expr = f"explode(sequence(0, int((length(ids) - 1) div {capacity * id_bytes}))) AS piece"
    start_expr = f"bigint(piece) * {capacity}"
    return tokenized.selectExpr("doc_id", "ids", piece_expr).selectExpr(
        "doc_id",
        "piece",
        f"{start_expr} AS start",
        f"least(length(ids) div {id_bytes} - {start_expr}, {capacity}) AS length",
        f"substring(ids, piece * {capacity * id_bytes} + 1, {capacity * id_bytes}) AS ids",
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int = CAPACITY
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset``. Lengths must be from 1 to ``capacity``."""
    materialized = materialize(pieces.select("length", struct("*").alias("row")))
    length_counts = dict(
        materialized.frame.groupBy("length").count().limit(capacity + 1).collect()
    )
    if not length_counts.keys() <= set(range(1, capacity + 1)):
        raise ValueError(f"pieces must hold from 1 to {capacity} tokens")
    slots = create_local_dataframe(
        pieces.sparkSession,
        _iter_slots(plan_patterns(length_counts, capacity)),
        "length long, first_rank long, end_rank long, repeats long, sequence long, place long",
    )
    # Length is a skewed key: all full pieces share a length, as do pieces of duplicate documents.
    order_by = [col("row.doc_id"), col("row.piece")]
    num_partitions = get_shuffle_partitions(pieces.sparkSession)
    ranked = with_position(
        materialized, "length", order_by, "rank", fewest_slices=num_partitions
    )
    return (
        ranked.join(broadcast(slots), "length")
        .where("first_rank <= rank AND rank < end_rank")
        .select(
            col("row")
            .withField(
                "sequence_id", expr("sequence + (rank - first_rank) div repeats")
            )
            .withField("offset", expr("place + (rank - first_rank) % repeats * length"))
            .alias("row")
        )
        .select("row.*")
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into one ``(sequence_id, ids, doc_ids, offsets)`` row per sequence."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def _iter_slots(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and target position for each run of equal lengths in a pattern."""
    next_rank, sequence_id = Counter(), 0
    for lengths, count in patterns:
        offset = 0
        for length, run in groupby(lengths):
            repeats = len(list(run))
            first_rank = next_rank[length]
            next_rank[length] += repeats * count
            yield length, first_rank, next_rank[length], repeats, sequence_id, offset
            offset += repeats * length
        sequence_id += count
