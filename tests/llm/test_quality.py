"""Test quality rules against a Python reference and the co-trained classifier on held-out data."""

from collections import Counter

import pytest

from kerbside.llm.documents import read_corpus_table
from kerbside.llm.quality_classifier import CoTrainingSettings, score_quality
from kerbside.llm.quality_rules import (
    BASE_POLICY,
    RULES,
    STANDARD_POLICY,
    STRICT_POLICY,
    compute_rule_ablations,
    apply_policy,
    write_quality_metrics,
)
from kerbside.llm.queries import quality_scores, quality_verdicts
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_random_words,
    prose,
    table,
    split_words,
)

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def measured(doc_id: int | None, text: str | None) -> tuple:
    words, text = split_words(text), text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    counts = (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )
    return doc_id, *counts, failed


@pytest.mark.usefixtures("without_python")
def test_quality_metrics_match_reference(spark, rng, tmp_path):
    fragments = ["a", "b", "A", "#<", "é ", " ", " ", " ", "\n", "\r\n", "\t"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(100)]
    texts += [prose(rng, rng.randrange(80), ["x", "y", "z"]) for _ in range(100)]
    texts += [*EDGE_CASE_TEXTS, "w " * 5, "w " * 6, "w " * 100_000, prose(rng, 100_000)]
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    verdicts_df = apply_policy(
        write_quality_metrics(make_documents(spark, rows), f"{tmp_path}/ledger")
    )
    assert_same_rows(
        verdicts_df.select(BASE_COLUMNS).collect(), [measured(*row) for row in rows]
    )
    assert verdicts_df.where("base_failed AND kept").isEmpty()


def test_policies_and_ablations_need_only_stored_metrics(spark, rng, tmp_path):
    def make_text(prefix: str, suffix: str) -> str:
        return "\n".join(prefix + prose(rng, 8)[:-1] + suffix for _ in range(4))

    expected_failures = {
        make_text("", "."): [],
        make_text("", ".").upper(): ["shouting"],
        make_text("", " $$$."): ["symbols"],
        make_text("", ""): ["unfinished_lines"],
        make_text("- ", ""): ["unfinished_lines", "bullet_lines"],
        make_text("", "…"): ["unfinished_lines", "ellipsis_lines"],
        make_text("", "9" * 99 + "."): ["word_length", "digits"],
        make_text("Again.\n", "."): ["duplicate_lines"],
        "Too short.": ["few_words"],
        "and so on " * 9 + ".": ["repeated_words"],
    }
    metrics_df = write_quality_metrics(
        make_documents(spark, enumerate(expected_failures)), f"{tmp_path}/ledger"
    )
    verdicts = apply_policy(metrics_df).orderBy("doc_id").collect()
    assert [row.failed_rules for row in verdicts] == list(expected_failures.values())
    expected_ids_by_policy = {
        BASE_POLICY: set(range(8)),
        STANDARD_POLICY: {0, 3, 7},
        STRICT_POLICY: {0},
    }
    for policy, expected_ids in expected_ids_by_policy.items():
        assert {
            row.doc_id
            for row in apply_policy(metrics_df, policy).where("kept").collect()
        } == expected_ids

    ablations = {row.rule: row for row in compute_rule_ablations(metrics_df).collect()}
    assert set(ablations) == set(RULES)
    assert ablations["unfinished_lines"][1:4] == (3, 2, 36 + 32)
    assert ablations["duplicate_lines"][1:4] == (1, 0, 0)
    assert ablations["bullet_lines"].always_with == ["unfinished_lines"]


def test_rule_verdicts_match_sample_labels(spark, larger_sample):
    labels_df = read_corpus_table(spark, larger_sample, "labels")
    rows = quality_verdicts(spark, larger_sample).join(labels_df, "doc_id").collect()
    assert all(row.kept == bool(row.quality) for row in rows if not row.base_failed)


def test_empty_input_returns_no_rows(spark, tmp_path):
    empty_df = make_documents(spark, [])
    metrics_df = write_quality_metrics(empty_df, f"{tmp_path}/ledger")
    assert (
        apply_policy(metrics_df).collect()
        == compute_rule_ablations(metrics_df).collect()
        == []
    )
    assert score_quality(
        empty_df, table(spark, [(1, 1)], "doc_id long, quality int")
    ).isEmpty()


def test_classifier_on_held_out_documents(spark, larger_sample):
    labels_df = read_corpus_table(spark, larger_sample, "labels")
    test_rows = (
        quality_scores(spark, larger_sample)
        .where("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert sum(row.kept == bool(row.quality) for row in test_rows) >= 0.9 * len(
        test_rows
    )


def test_co_training_learns_unlabeled_spam_from_source_view(spark, rng):
    good_words, labeled_spam_words, unlabeled_spam_words = (
        generate_random_words(rng, 40) for _ in range(3)
    )
    doc_specs = [(good_words, "press"), (labeled_spam_words, "farm")] * 100
    doc_specs += [(good_words, "press"), (unlabeled_spam_words, "farm")] * 200
    rows = [
        (n, prose(rng, 50, words), source)
        for n, (words, source) in enumerate(doc_specs)
    ]
    rows.append((-1, prose(rng, 50, unlabeled_spam_words), None))
    docs_df = table(spark, rows, "doc_id long, text string, source string")
    labels_df = table(
        spark, [(n, 1 - n % 2) for n in range(200)], "doc_id long, quality int"
    )

    def compute_text_score(rounds: int) -> float:
        scores_df = score_quality(docs_df, labels_df, CoTrainingSettings(rounds=rounds))
        return scores_df.where("doc_id = -1").first().text_score

    assert compute_text_score(rounds=1) < 0.02 and compute_text_score(rounds=0) > 0.2


def test_keeps_all_rows_when_no_labels_exist(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (4, "one"),
        (9, "long " * 200_000),
    ]
    labels_df = table(spark, [(None, 0), (1, None)], "doc_id long, quality int")
    scores_df = score_quality(make_documents(spark, rows), labels_df).select(
        "doc_id", "score", "kept"
    )
    assert_same_rows(scores_df.collect(), [(doc_id, 0.5, True) for doc_id, _ in rows])
