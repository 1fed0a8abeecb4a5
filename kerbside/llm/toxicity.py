"""Detect toxic text using maximal-scoring segments.

Each word is scored by its log-odds of occurring in toxic text. Hierarchical Dirichlet priors smooth
each word toward its stems, and the shortest stem toward the corpus base rate, so unseen inflections
are also scored. A linear scan finds all maximal segments of a text. In clean text, segments occur
at a constant rate with exponentially distributed scores, so their maximum follows a Gumbel
distribution. This null distribution gives each passage a length-adjusted p-value and is the basis
of the document's toxicity probability.

Words are split on whitespace, lowercased and stripped of non-alphanumeric characters. Null and
empty texts have no segments and get the lowest score. Without toxic labels nothing is flagged.
Each row is scored independently, based only on its text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    col,
    desc,
    exp,
    expm1,
    greatest,
    inline,
    lit,
    log1p,
    sqrt,
    struct,
    transform,
)

from kerbside.llm.batches import (
    EncodedWords,
    hash_strings,
    map_texts,
    offsets_to_row_indices,
    shingle_hashes,
    iter_slices,
    split_words,
)
from kerbside.llm.documents import text_or_empty
from kerbside.llm.expressions import let
from kerbside.llm.segments import maximal_segments
from kerbside.llm.supervision import fit_logistic, sample_labels
from kerbside.sources.scratch import materialize, scratch_scope

_STEM_CHARS = (3, 5, 7)
_MINHASH_SHINGLE_WORDS = 5
_SCAN_SCHEMA = "n_words int, segments array<struct<start int, n_words int, score double, words string>>"
_SEGMENT_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "n_words": pa.int32(),
        "score": pa.float64(),
        "words": pa.string(),
    }
)

# Priors: one segment of score 1 per this many clean words, and the logistic regression intercept
# and weights that map the two evidence features to log-odds.
_PRIOR_CLEAN_WORDS = 1000
_PRIOR_WEIGHTS = (-4.0, 1.0, 1.0)


@dataclass(frozen=True)
class ToxicitySettings:
    """Training and scoring parameters for the toxicity model.

    The model is fitted on at most ``most_labelled_rows`` documents and keeps their ``most_terms``
    most frequent words and stems; other words back off to their stems. ``prior_texts`` is the
    pseudo-count of each prior. A word scores its log-odds in excess of ``noise_floor``, minus the
    penalty ``gap_cost``, which limits the gaps between scoring words in a passage. Passages are
    reported if their p-value is at most ``significance``, and documents are predicted toxic if
    their score is at least ``threshold``.
    """

    most_labelled_rows: int = 200_000
    most_terms: int = 2_000_000
    prior_texts: float = 8.0
    noise_floor: float = 2.0
    gap_cost: float = 0.05
    significance: float = 0.05
    threshold: float = 0.3


@dataclass(frozen=True)
class Lexicon:
    """Word scorer. ``table`` holds sorted term hashes and their document frequencies by label."""

    table: Broadcast
    settings: ToxicitySettings

    def word_scores(
        self, words: pa.Array, held_out_label: int | None = None
    ) -> np.ndarray:
        """Score normalized words. Pass a training text's label for leave-one-out scoring."""
        known_terms, doc_freqs = self.table.value
        clean_total, toxic_total = doc_freqs.sum(axis=1)
        base_rate = (toxic_total + 1) / (clean_total + toxic_total + 2)
        rate = np.full(len(words), base_rate)
        for terms in _hash_terms(words) if toxic_total else ():
            indices = np.minimum(
                np.searchsorted(known_terms, terms), len(known_terms) - 1
            )
            counts = doc_freqs[:, indices] * (known_terms[indices] == terms)
            if held_out_label is not None:
                counts[held_out_label] = np.maximum(counts[held_out_label] - 1, 0)
            prior_weight = self.settings.prior_texts
            rate = (counts[1] + prior_weight * rate) / (
                counts.sum(axis=0) + prior_weight
            )
        # Clip the rate to bound any single word's contribution, however often it was seen.
        rate = rate.clip(1e-3, 1 - 1e-3)
        log_odds = np.log(rate / (1 - rate) * (1 - base_rate) / base_rate)
        return (
            np.maximum(log_odds - self.settings.noise_floor, 0) - self.settings.gap_cost
        )

    def scan(self, texts: pa.Array, held_out_label: int | None = None) -> pa.Array:
        """Return the word count and maximal segments of each text."""
        words = _normalize_words(texts)
        scores = self.word_scores(words.distinct, held_out_label)[words.codes]

        def iter_segments(text_start: int, text_end: int) -> Iterator[tuple]:
            for start, end, score in maximal_segments(scores[text_start:text_end]):
                codes = words.codes[text_start + start : text_start + end].tolist()
                yield start, end - start, score, " ".join(
                    words.distinct[c].as_py() for c in codes
                )

        segments = [
            list(iter_segments(*bounds)) for bounds in pairwise(words.offsets.tolist())
        ]
        return pa.StructArray.from_arrays(
            [
                pa.array(np.diff(words.offsets), pa.int32()),
                pa.array(segments, pa.list_(_SEGMENT_TYPE)),
            ],
            ["n_words", "segments"],
        )


@dataclass(frozen=True)
class NullDistribution:
    """Model of clean text: ``rate`` segments per word, with exponential scores of mean ``scale``."""

    rate: float
    scale: float

    def p_value(self, score: Column, n_words: Column) -> Column:
        """Return the probability that ``n_words`` clean words contain a segment reaching ``score``."""
        return -expm1(-self.rate * n_words * exp(-score / self.scale))

    def evidence(self, scan: Column) -> list[Column]:
        """Return two features: how far the maximum and total segment scores exceed expectation."""
        scores = scan["segments"]["score"]
        expected_segments = self.rate * greatest(scan["n_words"], lit(1))
        gumbel = array_max(scores) / self.scale - log1p(expected_segments)
        total_score = aggregate(scores, lit(0.0), lambda acc, x: acc + x)
        # The square of this is the Chernoff exponent of a Poisson sum of exponentials.
        excess = sqrt(total_score / self.scale) - sqrt(expected_segments)
        return [sqrt(greatest(gumbel, lit(0.0))), greatest(excess, lit(0.0))]


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    law: NullDistribution
    weights: tuple[float, ...]
    settings: ToxicitySettings

    def assess(self, text: Column) -> Column:
        """Return a struct of a text's ``score``, ``predicted`` label and significant ``passages``."""

        def build_prediction(scan: Column) -> Column:
            def with_p_value(segment: Column) -> Column:
                p_value = self.law.p_value(segment["score"], scan["n_words"])
                return segment.withField("p_value", p_value)

            terms = zip(self.weights, [lit(1.0), *self.law.evidence(scan)], strict=True)
            score = 1 / (1 + exp(-sum(weight * feature for weight, feature in terms)))
            passages = F.filter(
                transform(scan["segments"], with_p_value),
                lambda passage: passage["p_value"] <= self.settings.significance,
            )
            predicted = (score >= self.settings.threshold).cast("int")
            return struct(
                score.alias("score"),
                predicted.alias("predicted"),
                passages.alias("passages"),
            )

        return let(map_texts(text, self.lexicon.scan, _SCAN_SCHEMA), build_prediction)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``(doc_id, score, predicted, passages)`` for every row. Passages use word offsets."""
    return documents.select("doc_id", inline(array(model.assess(col("text")))))


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out documents predicted to be toxic, preserving all columns."""
    return documents.where(model.assess(col("text"))["predicted"] == 0)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit a model on the documents that have a ``(doc_id, toxic)`` row in ``labels``.

    Calibration uses leave-one-out scores, so each training text is scored as if it were unseen.
    """
    spark = documents.sparkSession
    with scratch_scope(spark):
        examples = _deduplicated_examples(documents, labels, settings)
        lexicon = _fit_lexicon(examples, settings)
        scanned = examples.mapInArrow(
            partial(_scan_leave_one_out, lexicon), f"label int, {_SCAN_SCHEMA}"
        )
        scans = materialize(scanned).frame
        n_segments, total_score, n_words = (
            scans.where("label = 0")
            .selectExpr(
                "coalesce(sum(size(segments)), 0)",
                "coalesce(sum(aggregate(segments.score, 0D, (a, b) -> a + b)), 0)",
                "coalesce(sum(n_words), 0)",
            )
            .first()
        )
        null_dist = NullDistribution(
            (n_segments + 1) / (n_words + _PRIOR_CLEAN_WORDS),
            (total_score + 1) / (n_segments + 1),
        )
        features_df = scans.select(
            "label", *null_dist.evidence(struct("n_words", "segments"))
        )
        targets, *features = (
            column.to_numpy() for column in features_df.toArrow().columns
        )
    weights = fit_logistic(np.column_stack(features), targets, _PRIOR_WEIGHTS)
    # Arrow's memory pool would otherwise retain the buffers used to collect the lexicon.
    pa.default_memory_pool().release_unused()
    return ToxicityModel(lexicon, null_dist, tuple(weights.tolist()), settings)


def _deduplicated_examples(
    documents: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Return one ``(label, text)`` example per near-duplicate cluster and label.

    Without deduplication, harmless words in repeated toxic texts would be scored as toxic.
    """
    sampled_labels = sample_labels(labels, "toxic", settings.most_labelled_rows)
    texts = documents.select("doc_id", text_or_empty().alias("text")).join(
        sampled_labels.for_join(), "doc_id"
    )
    labelled = materialize(
        texts.withColumn("family", map_texts(col("text"), _minhash, "long"))
    )
    representatives = labelled.frame.groupBy("family", "label").agg(
        F.min("doc_id").alias("doc_id")
    )
    representative_ids = sampled_labels.bounding(
        representatives.select("doc_id")
    ).for_join()
    return labelled.frame.join(representative_ids, "doc_id", "left_semi").select(
        "label", "text"
    )


def _fit_lexicon(examples: DataFrame, settings: ToxicitySettings) -> Lexicon:
    partial_counts = examples.mapInArrow(
        _count_terms, "term long, texts long, toxic long"
    )
    term_counts = materialize(
        partial_counts.groupBy("term").agg(
            F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
        )
    )
    terms = term_counts.frame
    if term_counts.rows > settings.most_terms:
        # Safe to collect: there are no more distinct document frequencies than labelled rows.
        histogram = np.array(
            terms.groupBy("texts").count().orderBy(desc("texts")).collect()
        )
        freq_cutoff = histogram[np.cumsum(histogram[:, 1]) > settings.most_terms][0, 0]
        terms = terms.where(col("texts") > int(freq_cutoff))
    hashes, doc_freqs, toxic_freqs = (
        column.to_numpy() for column in terms.toArrow().sort_by("term").columns
    )
    table = hashes, np.array([doc_freqs - toxic_freqs, toxic_freqs], dtype=np.int32)
    return Lexicon(examples.sparkSession.sparkContext.broadcast(table), settings)


def _normalize_words(texts: pa.Array) -> EncodedWords:
    words = split_words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.distinct), r"[^\pL\pM\pN]+", ""
    )
    encoded = normalized.dictionary_encode()
    return EncodedWords(
        encoded.dictionary, encoded.indices.to_numpy()[words.codes], words.offsets
    )


def _hash_terms(words: pa.Array) -> Iterator[np.ndarray]:
    """Yield hashes of the words' stems, shortest first, followed by hashes of the full words."""
    for stem_length in _STEM_CHARS:
        yield hash_strings(
            pc.utf8_slice_codeunits(words, 0, stem_length), stem_length
        ).view(np.int64)
    yield hash_strings(words).view(np.int64)


def _minhash(texts: pa.Array) -> pa.Array:
    """Compute a single MinHash per text. Near-duplicates usually get the same value."""
    words = split_words(texts)
    hashes = hash_strings(words.distinct)[words.codes]
    min_hashes = [
        shingle_hashes(hashes[start:end], _MINHASH_SHINGLE_WORDS).min(initial=2**64 - 1)
        for start, end in pairwise(words.offsets)
    ]
    return pa.array(np.array(min_hashes, dtype=np.uint64).view(np.int64))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's total and toxic document frequency for every batch slice."""
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            words = _normalize_words(batch["text"][row_slice])
            labels = batch["label"][row_slice].to_numpy()
            row_indices = offsets_to_row_indices(words.offsets)
            for hashes in _hash_terms(words.distinct):
                terms, term_codes = np.unique(hashes, return_inverse=True)
                pair_keys = np.sort(term_codes[words.codes] * len(labels) + row_indices)
                term_idx, text_idx = np.divmod(
                    pair_keys[np.diff(pair_keys, prepend=-1) > 0], len(labels)
                )
                toxic_freqs = np.bincount(
                    term_idx[labels[text_idx] == 1], minlength=len(terms)
                )
                yield pa.record_batch(
                    [terms, np.bincount(term_idx), toxic_freqs],
                    ["term", "texts", "toxic"],
                )


def _scan_leave_one_out(
    lexicon: Lexicon, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label in batch["label"].unique().to_pylist():
            label_batch = batch.filter(pc.equal(batch["label"], label))
            for row_slice in iter_slices(label_batch["text"]):
                scan = lexicon.scan(label_batch["text"][row_slice], label)
                columns = [label_batch["label"][row_slice], *scan.flatten()]
                yield pa.record_batch(columns, ["label", "n_words", "segments"])
