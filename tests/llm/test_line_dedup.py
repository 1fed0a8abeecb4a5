"""Test fuzzy line deduplication against a brute-force pairwise comparison."""

import pytest

from kerbside.llm.expressions import WHITE_SPACE
from kerbside.llm.line_dedup import (
    LineDedupSettings,
    dedup_lines,
    drop_duplicate_lines,
    duplicate_lines,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    components,
    make_documents,
    prose,
    is_jaccard_similar,
)


def shingles(line: str) -> set[str]:
    line = line.strip(WHITE_SPACE).lower()
    return {line[start : start + 8] for start in range(max(len(line) - 7, 1))} - {""}


@pytest.mark.usefixtures("any_size", "without_python")
def test_keeps_first_line_of_each_component(spark, rng):
    originals = [prose(rng, 60) for _ in range(6)]
    edit_chain = [originals[0]]
    for _ in range(12):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 1))
    long_line = prose(rng, 9000)
    lines = [
        *edit_chain,
        *(
            replace_random_words(rng, line, num_edits)
            for line in originals
            for num_edits in (0, 1, 1, 12, 20)
        ),
        *["Read on."] * 40,
        *("  READ ON.\r", "Read on", "\U0001f697" * 9, "\U0001f697" * 30, "", " ", ""),
        *(long_line, replace_random_words(rng, long_line, 50)),
    ]
    rng.shuffle(lines)
    texts = [
        "\n".join(lines[start : start + 4]) for start in range(0, len(lines), 4)
    ] + EDGE_CASE_TEXTS
    rows = list(zip(rng.sample(range(-50, 50), len(texts)), texts, strict=True))

    lines_by_doc = {
        doc_id: text.split("\n") for doc_id, text in rows if text is not None
    }
    shingle_sets = {
        (d, n): shingles(line)
        for d, doc_lines in lines_by_doc.items()
        for n, line in enumerate(doc_lines)
    }
    roots = components(
        shingle_sets, lambda a, b: is_jaccard_similar(shingle_sets[a], shingle_sets[b])
    )
    expected = [(doc_id, None, 0, 0) for doc_id, text in rows if text is None]
    for doc_id, doc_lines in lines_by_doc.items():
        deduped_lines = [
            line for n, line in enumerate(doc_lines) if roots[doc_id, n] == (doc_id, n)
        ]
        expected.append(
            (
                doc_id,
                "\n".join(deduped_lines),
                len(doc_lines),
                len(doc_lines) - len(deduped_lines),
            )
        )
    assert not is_jaccard_similar(shingles(edit_chain[0]), shingles(edit_chain[-1]))
    assert_same_rows(dedup_lines(make_documents(spark, rows)).collect(), expected)


def test_recall_at_threshold_matches_estimate_with_no_false_positives(spark, rng):
    rows = []
    for pair_idx in range(1200):
        line = "".join(rng.choices("abcdefghijklmnopqrstuvwxyzäöüéñ", k=107))
        rows += [
            (2 * pair_idx, line),
            (2 * pair_idx + 1, line[: 87 if pair_idx < 1000 else 86]),
        ]
    duplicates = duplicate_lines(make_documents(spark, rows)).collect()
    assert all(row.doc_id == row.kept_doc_id + 1 < 2000 for row in duplicates)
    assert len(duplicates) / 1000 == pytest.approx(
        LineDedupSettings().recall_at(0.8), abs=0.01
    )


def test_drops_documents_emptied_by_dedup_and_preserves_schema(spark):
    rows = [
        (5, "same\nown"),
        (5, "same\nown"),
        (5, "other"),
        (6, "same\n \nown"),
        (None, "same"),
    ]
    rows += [(7, None), (8, ""), (9, " ")]
    docs_df = make_documents(spark, rows)
    deduped_df = drop_duplicate_lines(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [(5, "own"), (5, "own"), (5, "other"), (None, "same"), *rows[-3:]]
    assert_same_rows(deduped_df.select("doc_id", "text").collect(), expected)


def test_empty_input(spark):
    assert dedup_lines(make_documents(spark, [])).collect() == []
