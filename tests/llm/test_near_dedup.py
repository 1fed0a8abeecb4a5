"""Test near-duplicate document detection against a brute-force pairwise comparison."""

import re

import pytest
from pyspark.sql.functions import arrays_overlap, col

from kerbside.llm.documents import read_corpus_table
from kerbside.llm.near_dedup import (
    CHUNK_SYMBOLS,
    SYMBOL_BITS,
    NearDedupSettings,
    drop_near_duplicates,
    hamming_distance,
    index_keys,
    find_near_duplicates,
)
from kerbside.llm.queries import near_duplicate_groups
from kerbside.sources.tables import create_local_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    components,
    make_documents,
    generate_random_words,
    prose,
    is_jaccard_similar,
    split_words,
)


def brute_force_dedup(rows: list, shingle_size: int) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in rows:
        words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets[doc_id] = {
            " ".join(words[start : start + shingle_size]) for start in starts
        }
    roots = components(
        shingle_sets, lambda a, b: is_jaccard_similar(shingle_sets[a], shingle_sets[b])
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, _ in rows
    ]


@pytest.mark.usefixtures("any_size")
def test_components_match_brute_force(spark, rng):
    edit_chain = [prose(rng, 150)]
    for _ in range(15):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 2))
    base_text = prose(rng, 200)
    shared_prefix = prose(rng, 120)
    long_text = prose(rng, 30_000)
    boundary_words = generate_random_words(rng, 104)
    texts = [
        *edit_chain,
        *(replace_random_words(rng, base_text, i % 9) for i in range(50)),
        *(f"{shared_prefix} {prose(rng, 25)}" for _ in range(20)),
        *(
            " ".join(boundary_words),
            " ".join(boundary_words[:84]),
            " ".join(boundary_words[21:]),
        ),
        *(
            long_text,
            replace_random_words(rng, long_text, 300),
            *["Two Words", "two\twords", "TWO WÖRDS"] * 15,
        ),
        *("two wörds", *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS),
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    rows += rows[:3]
    assert_same_rows(
        find_near_duplicates(make_documents(spark, rows)).collect(),
        brute_force_dedup(rows, 5),
    )


def test_sample_duplicate_groups_match_brute_force(spark, sample):
    rows = (
        read_corpus_table(spark, sample, "documents").select("doc_id", "text").collect()
    )
    assert_same_rows(
        near_duplicate_groups(spark, sample).collect(), brute_force_dedup(rows, 4)
    )


def test_pairs_within_hamming_radius_share_a_bucket(spark, rng):
    settings = NearDedupSettings()

    def make_signature_pair(errors_by_chunk: list[int]) -> tuple:
        original = [
            rng.getrandbits(SYMBOL_BITS * CHUNK_SYMBOLS) for _ in errors_by_chunk
        ]
        mutated = list(original)
        for chunk, errors in enumerate(errors_by_chunk):
            for symbol_idx in rng.sample(range(CHUNK_SYMBOLS), errors):
                mutated[chunk] ^= (
                    rng.choice([1, 2048, 4095, 1365]) << SYMBOL_BITS * symbol_idx
                )
        return original, mutated, sum(errors_by_chunk)

    worst_case = [1] + [2] * (settings.chunks - 1)
    rows = [
        make_signature_pair(rng.sample(worst_case, len(worst_case))) for _ in range(300)
    ] + [make_signature_pair([2] * settings.chunks)]
    a, b = col("a"), col("b")
    result_df = create_local_dataframe(
        spark, rows, "a array<long>, b array<long>, errors int"
    ).select(
        "errors", hamming_distance(a, b), arrays_overlap(index_keys(a), index_keys(b))
    )
    within = settings.radius
    beyond = settings.radius + 1
    assert set(map(tuple, result_df.collect())) == {
        (within, within, True),
        (beyond, beyond, False),
    }


def test_keeps_one_document_per_group_and_preserves_schema(spark):
    rows = [(3, "a b"), (2, "A B"), (None, "a b"), (3, "other"), (4, None), (5, None)]
    docs_df = make_documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_same_rows(deduped_df.select("doc_id", "text").collect(), rows[1:])


def test_empty_input(spark):
    assert find_near_duplicates(make_documents(spark, [])).collect() == []
