"""Test toxic passage detection and scoring, using nonsense words in place of real insults."""

import random

import numpy as np
import pytest

from kerbside.llm.documents import read_corpus_table
from kerbside.llm.queries import toxicity_scores
from kerbside.llm.segments import maximal_segments
from kerbside.llm.supervision import fit_logistic, held_out, sample_labels, sigmoid
from kerbside.llm.toxicity import (
    ToxicitySettings,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_random_words,
    prose,
    table,
)

VOCABULARY = generate_random_words(random.Random(1), 300)
INSULTS = ["zorblat", "quibnok", "snarfle"]


def make_labels(spark, rows):
    return table(spark, rows, "doc_id long, toxic int")


def find_max_scoring_segments(scores: list[int], offset: int = 0) -> list[tuple]:
    spans = [(a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    start, end = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[start:end]) <= 0:
        return []
    best = offset + start, offset + end, sum(scores[start:end])
    return [
        *find_max_scoring_segments(scores[:start], offset),
        best,
        *find_max_scoring_segments(scores[end:], best[1]),
    ]


def test_maximal_segments_match_recursive_search(rng):
    for _ in range(500):
        scores = [rng.randint(-5, 4) for _ in range(rng.randrange(25))]
        assert maximal_segments(np.array(scores)) == find_max_scoring_segments(scores)


def test_logistic_fit_recovers_known_weights():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(20_000, 2))
    labels = rng.random(20_000) < sigmoid(features @ [2, -1] + 0.5)
    assert fit_logistic(features, labels, (0, 0, 0)) == pytest.approx(
        [0.5, 2, -1], abs=0.08
    )


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(2)
    duplicated_toxic_text = (
        f"{prose(rng, 60, VOCABULARY)} teapot kettle {' '.join(INSULTS)}"
    )
    texts = [prose(rng, rng.randint(20, 200), VOCABULARY) for _ in range(300)]
    texts = [
        f"{text} {prose(rng, 3, INSULTS)}" if n < 40 else text
        for n, text in enumerate(texts)
    ]
    labels = [(n, int(n < 40 or n >= 300)) for n in range(400)]
    docs_df = make_documents(
        spark, enumerate(texts + [duplicated_toxic_text] * 100 + [None])
    )
    return docs_df, make_labels(
        spark, [*labels, (400, 0), (None, 1), (50, None), (0, 1)]
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity(*training)


def test_finds_all_toxic_passages_in_long_text(spark, model, rng):
    parts = [prose(rng, 30_000, VOCABULARY), "Zorblat, QUIBNOK snarfles!"]
    (row,) = score_toxicity(
        make_documents(spark, [(1, " ".join(parts * 2))]), model
    ).collect()
    assert row.predicted == 1
    assert [(p.start, p.n_words, p.words) for p in row.passages] == [
        (start, 3, "zorblat quibnok snarfles") for start in (30_000, 60_003)
    ]


def test_drop_toxic_preserves_schema_and_non_toxic_rows(spark, model, rng):
    clean_texts = [
        *EDGE_CASE_TEXTS,
        prose(rng, 5000, VOCABULARY),
        "teapot kettle teapot",
    ]
    rows = [*enumerate(clean_texts), (0, None), (None, "")]
    docs_df = make_documents(spark, [*rows, (0, " ".join(INSULTS))])
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_same_rows(filtered_df.select("doc_id", "text").collect(), rows)
    assert score_toxicity(make_documents(spark, []), model).collect() == []


def test_label_sample_and_lexicon_respect_size_limits(spark, training):
    assert sample_labels(training[1], "toxic", 50).rows == 50
    small_model = fit_toxicity(*training, ToxicitySettings(most_terms=500))
    assert 400 < len(small_model.lexicon.table.value[0]) <= 500


@pytest.mark.parametrize("known", [[], [(1, 0)]], ids=["no labels", "no toxic label"])
def test_flags_nothing_without_toxic_labels(spark, known):
    docs_df = make_documents(spark, [(1, "zorblat zorblat"), (2, None)])
    scores = score_toxicity(
        docs_df, fit_toxicity(docs_df, make_labels(spark, known))
    ).collect()
    assert [(0 < row.score < 0.3, row.predicted) for row in scores] == [(True, 0)] * 2


def test_held_out_f1_meets_threshold_without_label_leakage(
    spark, larger_sample, tmp_path
):
    labels_df = read_corpus_table(spark, larger_sample, "labels")
    scores_df = toxicity_scores(spark, larger_sample)
    test_rows = scores_df.where("held_out").join(labels_df, "doc_id").collect()
    true_positives = sum(row.toxic and row.predicted for row in test_rows)
    assert (
        2 * true_positives / sum(row.toxic + row.predicted for row in test_rows) >= 0.75
    )

    flipped_df = labels_df.withColumn(
        "toxic", labels_df.toxic.bitwiseXOR(held_out().cast("int"))
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{larger_sample}/documents.parquet")
    rerun_scores = (
        toxicity_scores(spark, str(tmp_path)).select("doc_id", "score").collect()
    )
    assert dict(rerun_scores) == pytest.approx(
        dict(scores_df.select("doc_id", "score").collect())
    )
