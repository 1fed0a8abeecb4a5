"""Test benchmark overlap detection against a brute-force sliding-window search."""

import re
from itertools import combinations

import numpy as np
import pytest

from kerbside.llm.decontamination import (
    OverlapSettings,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    make_documents,
    prose,
    table,
)


def make_benchmark(spark, texts):
    return table(spark, enumerate(texts), "item_id long, text string")


def has_ngram_overlap(document: str | None, item: str | None) -> bool:
    doc_words, item_words = (
        re.findall(r"[^\W_]+", (text or "").lower()) for text in (document, item)
    )
    if len(item_words) < 7 or not doc_words:
        return False
    match_matrix = np.array(doc_words)[:, None] == np.array(item_words)
    max_matches = max(
        np.convolve(match_matrix.diagonal(offset), np.ones(16)).max()
        for offset in range(1 - len(doc_words), len(item_words))
    )
    return bool(max_matches >= min(13, len(item_words)))


def test_default_masks_have_no_false_negatives():
    settings = OverlapSettings()
    shifted_masks = [
        {start + idx for idx, bit in enumerate(mask) if bit == "1"}
        for mask in settings.masks
        for start in range(settings.window - len(mask) + 1)
    ]
    for match_positions in combinations(range(settings.window), settings.matches):
        assert any(
            mask_positions <= set(match_positions) for mask_positions in shifted_masks
        )


@pytest.mark.usefixtures("any_size", "without_python")
def test_contamination_flags_match_brute_force(spark, rng):
    items = [prose(rng, count) for count in (40, 30, 20, 16, 13, 9, 7, 6)]
    texts = [*EDGE_CASE_TEXTS, *items, items[0].upper().replace(" ", ",\n ")]
    texts.append(prose(rng, 20_000) + items[1])
    for _ in range(150):
        words = rng.choice(items).split(" ")
        excerpt = words[rng.randrange(len(words) // 2) :][: rng.randint(10, 25)]
        leaked_text = replace_random_words(
            rng, " ".join(excerpt), rng.randint(0, len(excerpt) // 3)
        )
        texts.append(
            f"{prose(rng, rng.randrange(4))} {leaked_text} {prose(rng, rng.randrange(4))}"
        )
    items += [items[0], None, ""]

    expected = [
        (n, any(has_ngram_overlap(text, item) for item in items))
        for n, text in enumerate(texts)
    ]
    assert 30 < sum(flag for _, flag in expected) < 130
    flagged_df = flag_contaminated(
        make_documents(spark, enumerate(texts)), make_benchmark(spark, items)
    )
    assert_same_rows(flagged_df.select("doc_id", "contaminated").collect(), expected)


def test_finds_overlap_with_every_sixth_word_replaced(spark, rng):
    item = prose(rng, 50)
    leaked_words = [
        word if idx % 6 != 3 else "swapped"
        for idx, word in enumerate(item.split()[10:40])
    ]
    docs_df = make_documents(
        spark, [(7, f"{prose(rng, 5)} {' '.join(leaked_words)} {prose(rng, 9)}")]
    )
    overlaps_df = find_overlaps(
        docs_df, make_benchmark(spark, [prose(rng, 30), item, item])
    )
    assert overlaps_df.collect() == [(7, 1, 5, 30, 10)]


def test_keeps_clean_documents_and_preserves_schema(spark, rng):
    item = prose(rng, 20)
    clean_rows = [(1, "clean"), (1, "clean"), (None, "clean"), (2, None)]
    docs_df = make_documents(
        spark, [*clean_rows, (1, item), (None, item), (3, item), (3, item)]
    )
    clean_df = drop_contaminated(docs_df, make_benchmark(spark, [item]))
    assert clean_df.dtypes == docs_df.dtypes
    assert_same_rows(clean_df.select("doc_id", "text").collect(), clean_rows)


def test_empty_tables(spark, rng):
    text = prose(rng, 20)
    assert (
        flag_contaminated(
            make_documents(spark, []), make_benchmark(spark, [text])
        ).collect()
        == []
    )
    flagged_df = flag_contaminated(
        make_documents(spark, [(1, text)]), make_benchmark(spark, [])
    )
    assert flagged_df.collect() == [(1, False, 0, 0)]
