"""Test tokenization against the reference tokenizer, and packing by round-tripping documents."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from kerbside.llm.documents import read_corpus_table
from kerbside.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    assign_pieces_to_sequences,
)
from kerbside.llm.packing_plan import PackingPattern, plan_patterns
from kerbside.llm.queries import packed_pieces, compute_piece_placements
from kerbside.llm.tokenizing import Vocabulary, tokenize
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, prose, tokenize_texts

WORD_BPE = "word_bpe_49k.json"


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        candidates = [space for space in free_space if space >= length]
        if candidates:
            free_space.remove(min(candidates))
        free_space.append(min(candidates, default=capacity) - length)
    return len(free_space)


def sequence_lengths(pieces: list) -> list[int]:
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda row: row.offset):
        assert piece.offset == end_offsets[piece.sequence_id]
        end_offsets[piece.sequence_id] += piece.length
    return list(end_offsets.values())


@pytest.mark.parametrize("name", [WORD_BPE, "byte_bpe_50k.json"])
def test_per_word_encoding_matches_full_text_encoding(spark, rng, name):
    fragments = [*"    \n\t\r  \u0085\x1ćaZé9.'Σ\U0001f697", "'s", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)]
    texts += [*EDGE_CASE_TEXTS, prose(rng, 50_000), "x" * 20_000]
    tokenized_df = tokenize(
        make_documents(spark, enumerate(texts)), Vocabulary.load(name, 2)
    ).orderBy("doc_id")
    assert [
        unpack_token_ids(row.ids) for row in tokenized_df.collect()
    ] == tokenize_texts(name, texts, 2)


def test_bpe_merges_do_not_cross_word_boundaries(spark):
    # A synthetic vocabulary whose only merge is prevented by the pre-tokenizer's split pattern.
    tokenizer = Tokenizer(BPE({"a": 0, "b": 1, "Ġ": 2, "aĠ": 3}, [("a", "Ġ")]))
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False)
    tokenized_df = tokenize(
        make_documents(spark, [(1, " a b")]), Vocabulary(tokenizer.to_str(), end_id=9)
    )
    assert unpack_token_ids(tokenized_df.first().ids) == [2, 0, 2, 1, 9]


def test_exact_fit_uses_fewer_sequences_than_best_fit_decreasing():
    lengths = [51] * 6 + [27] * 6 + [26] * 6 + [23] * 12
    assert best_fit_decreasing(lengths, 100) == 11
    expected = [PackingPattern((51, 26, 23), 6), PackingPattern((27, 27, 23, 23), 3)]
    assert plan_patterns(Counter(lengths), 100) == expected


def test_exact_fit_respects_available_piece_counts():
    assert plan_patterns({60: 2, 20: 3}, 100) == [
        PackingPattern((60, 20, 20), 1),
        PackingPattern((60, 20), 1),
    ]


def test_plans_use_each_piece_once_and_fewer_sequences_than_baseline(rng):
    planned_total = baseline_total = 0
    for _ in range(150):
        capacity = rng.choice([1, 10, 64, 200])
        max_length = rng.randint(1, capacity)
        lengths = [rng.randint(1, max_length) for _ in range(rng.randrange(120))]
        patterns = plan_patterns(Counter(lengths), capacity)
        assert all(sum(piece_lengths) <= capacity for piece_lengths, _ in patterns)
        assert sorted(
            n for piece_lengths, count in patterns for n in piece_lengths * count
        ) == sorted(lengths)
        planned_total += sum(count for _, count in patterns)
        baseline_total += best_fit_decreasing(lengths, capacity)
    assert planned_total < baseline_total


def test_plan_size_is_bounded_for_large_corpus(rng):
    counts = {
        length: rng.randrange(10**9) * (2100 - length) for length in range(1, 2049)
    }
    patterns = plan_patterns(counts, 2048)
    min_sequences = sum(length * count for length, count in counts.items()) / 2048
    assert len(patterns) < 3 * 2048
    assert sum(count for _, count in patterns) < 1.001 * min_sequences


@pytest.mark.usefixtures("any_size")
def test_documents_round_trip_through_packed_sequences(spark, rng):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(rng, rng.randrange(30)) for _ in range(60)),
        prose(rng, 900),
    ]
    rows = [*enumerate(texts), (9, texts[9]), (None, "no id"), (99, "a " * 63)]
    tokenized_df = tokenize(make_documents(spark, rows), Vocabulary.load(WORD_BPE, 0))
    placements_df = assign_pieces_to_sequences(split_into_pieces(tokenized_df, 64), 64)
    sequences = {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in assemble_sequences(placements_df).collect()
    }
    pieces = placements_df.collect()
    assert max(sequence_lengths(pieces)) == 64
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][row.offset :][: row.length],
        )
        for row in pieces
    ]
    expected = [
        (doc_id, start // 64, start, token_ids[start : start + 64])
        for (doc_id, _), token_ids in zip(
            rows, tokenize_texts(WORD_BPE, (text for _, text in rows), 0)
        )
        for start in range(0, len(token_ids), 64)
    ]
    assert_same_rows(actual, expected)


def test_sample_documents_pack_near_optimally(spark, sample):
    rows = read_corpus_table(spark, sample, "documents").collect()
    expected = []
    for row, token_ids in zip(
        rows, tokenize_texts(WORD_BPE, (row.text for row in rows), 0), strict=True
    ):
        for start in range(0, len(token_ids), 2048):
            piece = np.array(token_ids[start : start + 2048], "<u4")
            expected.append(
                (row.doc_id, start // 2048, start, len(piece), zlib.crc32(piece))
            )
    pieces = packed_pieces(spark, sample).collect()
    assert_same_rows([piece[:5] for piece in pieces], expected)
    lengths = sequence_lengths(pieces)
    assert max(lengths) == 2048 and len(lengths) <= math.ceil(sum(lengths) / 2048) + 1


def test_empty_input(spark):
    assert compute_piece_placements(make_documents(spark, [])).collect() == []
