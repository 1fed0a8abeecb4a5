"""Near-duplicate detection using a multi-index Hamming join on b-bit MinHash signatures.

A signature consists of ``chunks`` chunks of five 12-bit MinHash values. If two signatures differ in
fewer than ``2 * chunks`` values, then by the pigeonhole principle some chunk differs in at most
one. Each chunk is indexed under all five leave-one-out keys, so every pair within that radius
shares a bucket. Candidate pairs within the radius are verified against their full shingle sets.

Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size yields
a single shingle. Rows with null text, no words or a null id are never matched and always kept.
Duplicate rows each get their document's result. Only the ``doc_id`` and ``text`` columns are read.
"""

import string
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    coalesce,
    col,
    count,
    expr,
    first,
    flatten,
    lit,
    shiftleft,
    shiftright,
    transform,
    translate,
    when,
    zip_with,
)

from kerbside.llm.batches import (
    hash_strings,
    map_texts,
    splitmix64,
    shingle_hashes,
    split_words,
)
from kerbside.llm.documents import document_key, join_decisions, exclude_documents
from kerbside.llm.expressions import word_shingles, words
from kerbside.llm.linking import (
    LinkRule,
    find_connected_components,
    distinct_nodes,
    find_shared_buckets,
)
from kerbside.llm.union_find import with_root
from kerbside.operators.lookup import join_lookup
from kerbside.sources.scratch import materialize_and_clean_up, materialize

SYMBOL_BITS = 12
CHUNK_SYMBOLS = 5
_SHIFTS = range(0, SYMBOL_BITS * CHUNK_SYMBOLS, SYMBOL_BITS)
_SHINGLE_BATCH_SIZE = 2048
_FINGERPRINT_SCHEMA = "n_shingles long, digest binary, signature array<long>"


@dataclass(frozen=True)
class NearDedupSettings:
    """MinHash settings. The defaults miss about 1 in 30,000 pairs at Jaccard similarity 0.8."""

    shingle_words: int = 5
    percent: int = 80
    chunks: int = 16

    @property
    def radius(self) -> int:
        """Maximum Hamming distance at which two signatures are guaranteed to share a bucket."""
        return 2 * self.chunks - 1


def find_near_duplicates(
    documents: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for each row.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component.
    """
    components = materialize_and_clean_up(
        documents.sparkSession, lambda: _assign_components(documents, settings)
    )
    return components.frame.select(
        "document.doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns."""

    def find_duplicates() -> DataFrame:
        return (
            _assign_components(documents, settings).where("NOT kept").select("document")
        )

    return exclude_documents(
        documents, materialize_and_clean_up(documents.sparkSession, find_duplicates)
    )


def index_keys(signature: Column) -> Column:
    """Return a signature's leave-one-out bucket keys, tagged by chunk and omitted position."""

    def chunk_keys(chunk: Column, chunk_index: Column) -> Column:
        def leave_one_out_key(position: int, shift: int) -> Column:
            upper_bits = shiftleft(shiftright(chunk, shift + SYMBOL_BITS), shift)
            tag = chunk_index.cast("long") * CHUNK_SYMBOLS + position
            return (
                shiftleft(tag, _SHIFTS[-1])
                + upper_bits
                + chunk.bitwiseAND((1 << shift) - 1)
            )

        return array(
            *(
                leave_one_out_key(position, shift)
                for position, shift in enumerate(_SHIFTS)
            )
        )

    return flatten(transform(signature, chunk_keys))


def hamming_distance(left: Column, right: Column) -> Column:
    """Count the MinHash values that differ between two signatures."""
    top_bit_mask = sum(1 << (shift + SYMBOL_BITS - 1) for shift in _SHIFTS)
    low_bits_mask = top_bit_mask - sum(1 << shift for shift in _SHIFTS)

    def add_mismatches(acc: Column, difference: Column) -> Column:
        # Adding all ones to a value's low bits carries into its top bit unless they are all zero.
        carried = difference.bitwiseAND(low_bits_mask) + low_bits_mask
        return acc + bit_count(carried.bitwiseOR(difference).bitwiseAND(top_bit_mask))

    differences = zip_with(left, right, lambda a, b: a.bitwiseXOR(b))
    return aggregate(differences, lit(0), add_mismatches)


def _assign_components(documents: DataFrame, settings: NearDedupSettings) -> DataFrame:
    def to_shingles(text: Column) -> Column:
        lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
        return word_shingles(words(lowercased), settings.shingle_words)

    def is_within_radius(left: Column, right: Column) -> Column:
        return hamming_distance(left, right) <= settings.radius

    rule = LinkRule(index_keys, to_shingles, settings.percent, is_within_radius)
    fingerprint = map_texts(
        col("text"), partial(_compute_fingerprints, settings), _FINGERPRINT_SCHEMA
    )
    fingerprinted = documents.select(document_key(), fingerprint.alias("fingerprint"))
    fingerprints = materialize(fingerprinted.select("document", "fingerprint.*")).frame

    # Collapse documents with identical shingle sets into one node, keyed by their smallest id.
    is_eligible = expr("n_shingles > 0 AND document.doc_id IS NOT NULL")
    nodes = materialize(
        fingerprints.where(is_eligible)
        .groupBy("digest")
        .agg(
            F.min("document").alias("document"),
            count("*").alias("copies"),
            first("signature").alias("signature"),
        )
        .withColumn("node", col("document.doc_id"))
    ).frame
    shared_buckets = find_shared_buckets(nodes, rule)
    candidates = nodes.select("document", "node").join(
        distinct_nodes(shared_buckets).for_join(), "node"
    )
    texts = join_decisions(documents, materialize(candidates), "inner").select(
        "node", "row.text"
    )
    forest = find_connected_components(
        nodes, shared_buckets, materialize(texts.distinct()), rule
    )

    digest_roots = with_root(nodes.select("node", "digest", "copies"), "node", forest)
    digest_roots = digest_roots.where("copies > 1 OR root != node").select(
        "digest", "root", "copies"
    )
    document_roots = join_lookup(
        fingerprints.drop("signature"),
        when(is_eligible, col("digest")),
        materialize(digest_roots),
        "root",
        "document",
    )
    component_id = coalesce("root", "document.doc_id")
    is_kept = component_id.eqNullSafe(col("document.doc_id"))
    return document_roots.select(
        "document",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )


def _compute_fingerprints(settings: NearDedupSettings, texts: pa.Array) -> pa.Array:
    """Compute each text's distinct shingle count, shingle set digest and MinHash signature."""
    tokenized = split_words(pc.ascii_lower(texts))
    word_hashes = hash_strings(tokenized.distinct)[tokenized.codes]
    multipliers = (
        splitmix64(np.arange(settings.chunks * CHUNK_SYMBOLS)).astype(np.uint32)[
            :, None
        ]
        | 1
    )
    minhashes = np.full(
        (len(texts), len(multipliers)), np.iinfo(np.uint32).max, np.uint32
    )
    shingle_counts, digests = [], []
    for row_minhashes, (start, end) in zip(
        minhashes, pairwise(tokenized.offsets), strict=True
    ):
        sorted_hashes = np.sort(
            shingle_hashes(word_hashes[start:end], settings.shingle_words)
        )
        shingles = np.concatenate(
            [
                sorted_hashes[:1],
                sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
            ]
        )
        shingle_counts.append(len(shingles))
        digests.append(blake2b(shingles, digest_size=16).digest())
        hashes32 = (shingles >> 32).astype(np.uint32) | 1
        for offset in range(0, len(hashes32), _SHINGLE_BATCH_SIZE):
            permuted = multipliers * hashes32[offset : offset + _SHINGLE_BATCH_SIZE]
            np.minimum(row_minhashes, permuted.min(axis=1), out=row_minhashes)

    symbols = (
        (splitmix64(minhashes) >> (64 - SYMBOL_BITS))
        .astype(np.int64)
        .reshape(-1, CHUNK_SYMBOLS)
    )
    chunks = (symbols << np.array(_SHIFTS)).sum(axis=1)
    signatures = pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * settings.chunks, chunks
    )
    return pa.StructArray.from_arrays(
        [
            pa.array(shingle_counts, pa.int64()),
            pa.array(digests, pa.binary()),
            signatures,
        ],
        ["n_shingles", "digest", "signature"],
    )
