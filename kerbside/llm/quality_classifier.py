"""Document quality classification using co-training (Blum and Mitchell, 1998).

Two naive Bayes classifiers use different views of a document: its words and its metadata (metadata
columns, size and layout). In each round, each classifier trains on the true labels plus the other's
high-confidence pseudo-labels. A held-out split calibrates each view and the final ensemble. Texts
are scanned once; training rounds read only the extracted features.

Null text is treated as empty, and null or missing metadata as an ordinary value. With no labels,
every score is 0.5. Every row is scored; rows with a null id are treated as unlabelled.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    expr,
    floor,
    lit,
    log2,
    octet_length,
    pmod,
)

from kerbside.llm.batches import (
    hash_strings,
    map_texts,
    lengths_to_offsets,
    offsets_to_row_indices,
    pack,
    iter_slices,
    split_words,
    unpack,
)
from kerbside.llm.documents import text_or_empty
from kerbside.llm.supervision import fit_logistic, sample_labels, sigmoid
from kerbside.sources.scratch import materialize_and_clean_up, materialize

# Features are hashed into this many buckets per view, which fixes the size of the model.
_HASH_BUCKETS = 1 << 16
_VIEWS = ("text", "metadata")
_SUFFIX_CHARS = 2
_SMOOTHING_DOCUMENTS = 5.0
_CALIBRATION_PARTS = 4


@dataclass(frozen=True)
class CoTrainingSettings:
    """Co-training hyperparameters.

    At most ``most_labelled_rows`` labels are used, with a quarter reserved for calibration.
    ``confidence`` is the minimum probability for a view to assign a pseudo-label. Documents that
    score at least ``threshold`` are kept.
    """

    most_labelled_rows: int = 200_000
    rounds: int = 2
    confidence: float = 0.95
    threshold: float = 0.5
    metadata_columns: tuple[str, ...] = ("lang", "source")


@dataclass(frozen=True)
class _Model:
    """Bucket log-odds weights and the calibration intercept and slope for each view."""

    weights: np.ndarray
    calibration: np.ndarray

    def log_odds(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the calibrated log-odds of good quality, indexed by view and row."""
        margins = [
            np.bincount(rows, values * weights[buckets], len(batch))
            for weights, (rows, buckets, values) in zip(
                self.weights, _to_sparse_views(batch), strict=True
            )
        ]
        return self.calibration[:, :1] + self.calibration[:, 1:] * np.array(margins)


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> DataFrame:
    """Train the classifier and return ``(doc_id, score, kept, text_score, metadata_score)``.

    ``labels`` has columns ``(doc_id, quality)``, where 1 means good quality. Every row is scored
    with its probability of belonging to that class.
    """

    def train_and_score() -> DataFrame:
        features = _build_features(documents, labels, settings)
        is_calibration_row = expr(
            f"label IS NOT NULL AND pmod(xxhash64(doc_id, 1), {_CALIBRATION_PARTS}) = 0"
        )
        calibration_df = materialize(features.where(is_calibration_row)).frame
        model = None
        for _ in range(settings.rounds + 1):
            weights = _fit_naive_bayes(
                features.where(~is_calibration_row), model, settings.confidence
            )
            model, (intercept, text_weight, metadata_weight) = _calibrate(
                weights, calibration_df
            )

        def to_probability(log_odds: Column) -> Column:
            return 1 / (1 + exp(-log_odds))

        text_log_odds, metadata_log_odds = map(col, _VIEWS)
        score = to_probability(
            intercept
            + text_weight * text_log_odds
            + metadata_weight * metadata_log_odds
        )
        return _with_log_odds(features, model).select(
            "doc_id",
            score.alias("score"),
            (score >= settings.threshold).alias("kept"),
            *(to_probability(col(view)).alias(f"{view}_score") for view in _VIEWS),
        )

    return materialize_and_clean_up(documents.sparkSession, train_and_score).frame


def _build_features(
    documents: DataFrame, labels: DataFrame, settings: CoTrainingSettings
) -> DataFrame:
    sampled_labels = sample_labels(labels, "quality", settings.most_labelled_rows)
    text_features = map_texts(
        col("text"), _term_frequencies, "buckets binary, shares binary"
    )
    columns = [name for name in settings.metadata_columns if name in documents.columns]
    views = documents.select(
        "doc_id",
        text_features.alias("words"),
        _metadata_features(columns).alias("facts"),
    )
    labelled = views.select("doc_id", "words.*", "facts").join(
        sampled_labels.for_join(), "doc_id", "left"
    )
    return materialize(labelled).frame


def _metadata_features(columns: list[str]) -> Column:
    """Build the metadata view by hashing the given columns, text size and layout into buckets."""
    text = text_or_empty()
    size = octet_length(text) + 1

    def segment_length_bin(delimiter: str, bins_per_doubling: int) -> Column:
        num_segments = size - octet_length(F.replace(text, lit(delimiter)))
        return floor(bins_per_doubling * log2(size / num_segments))

    layout = [
        floor(log2(size)),
        segment_length_bin("\n", 1),
        segment_length_bin(". ", 2),
        segment_length_bin(" ", 8),
    ]
    features = enumerate([*map(col, columns), *layout])
    return array(
        *(
            pmod(F.hash(lit(index), feature), _HASH_BUCKETS)
            for index, feature in features
        )
    )


def _term_frequencies(texts: pa.Array) -> pa.Array:
    """Build the text view: hashed word and suffix frequencies, normalized by word count.

    A word that repeats the previous word is counted in bucket 0 instead of its own bucket.
    """
    tokenized = split_words(texts)
    rows = offsets_to_row_indices(tokenized.offsets)
    suffixes = pc.utf8_slice_codeunits(tokenized.distinct, -_SUFFIX_CHARS)
    word_buckets, suffix_buckets = (
        (hash_strings(strings, seed) % _HASH_BUCKETS).astype(np.int64)[tokenized.codes]
        for seed, strings in enumerate([tokenized.distinct, suffixes])
    )
    word_buckets[1:][(np.diff(tokenized.codes) == 0) & (np.diff(rows) == 0)] = 0
    flat_indices, counts = np.unique(
        rows * _HASH_BUCKETS + [word_buckets, suffix_buckets], return_counts=True
    )
    row, bucket = np.divmod(flat_indices, _HASH_BUCKETS)
    frequencies = counts / np.diff(tokenized.offsets)[row]
    offsets = lengths_to_offsets(np.bincount(row, minlength=len(texts)))
    columns = [
        pack(bucket.astype(np.uint16), offsets),
        pack(frequencies.astype(np.float16), offsets),
    ]
    return pa.StructArray.from_arrays(columns, ["buckets", "shares"])


def _to_sparse_views(
    batch: pa.RecordBatch,
) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Return each view of a batch as a sparse COO matrix: ``(rows, buckets, values)``."""
    buckets, offsets = unpack(batch["buckets"], np.uint16)
    frequencies, _ = unpack(batch["shares"], np.float16)
    meta_buckets = batch["facts"].flatten().to_numpy()
    meta_rows = offsets_to_row_indices(batch["facts"].offsets.to_numpy())
    return [
        (offsets_to_row_indices(offsets), buckets, frequencies),
        (meta_rows, meta_buckets, np.ones(len(meta_buckets))),
    ]


def _fit_naive_bayes(
    features: DataFrame, teacher: _Model | None, confidence: float
) -> np.ndarray:
    """Fit naive Bayes weights for both views on true labels and pseudo-labels from ``teacher``."""
    train_df = features if teacher else features.where("label IS NOT NULL")
    partial_sums = train_df.mapInArrow(
        partial(_sum_features, teacher, confidence), "cell long, amount double"
    )
    flat_indices, totals = partial_sums.groupBy("cell").sum("amount").toArrow().columns
    sums = np.bincount(
        flat_indices.to_numpy(), totals.to_numpy(), 8 * _HASH_BUCKETS
    ).reshape(2, 2, 2, -1)

    # Cap each class's pseudo-label weight at its true-label weight, regardless of corpus size.
    true_counts, pseudo_counts = sums
    true_mass, pseudo_mass = sums.sum(axis=-1, keepdims=True)
    counts = true_counts + pseudo_counts * np.minimum(
        1, true_mass / np.maximum(pseudo_mass, 1)
    )
    pooled = counts.sum(axis=1, keepdims=True) + 1 / _HASH_BUCKETS
    counts = counts + _SMOOTHING_DOCUMENTS * pooled / pooled.sum(axis=-1, keepdims=True)
    log_probs = np.log(counts / counts.sum(axis=-1, keepdims=True))
    return np.where(sums.sum(axis=(0, 2)) > 0, log_probs[:, 1] - log_probs[:, 0], 0)


def _sum_features(
    teacher: _Model | None, confidence: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum a partition's features by the flattened index (is pseudo-label, view, label, bucket)."""
    sums = np.zeros(8 * _HASH_BUCKETS)
    for batch in (
        full_batch[rows]
        for full_batch in batches
        for rows in iter_slices(full_batch["buckets"])
    ):
        true_labels = batch["label"].fill_null(-1).to_numpy()
        probs = sigmoid(
            teacher.log_odds(batch) if teacher else np.zeros((2, len(batch)))
        )
        for view, (rows, buckets, values) in enumerate(_to_sparse_views(batch)):
            other_view_probs = probs[1 - view]
            pseudo_labels = np.select(
                [other_view_probs >= confidence, other_view_probs <= 1 - confidence],
                [1, 0],
                -1,
            )
            labels = np.where(true_labels >= 0, true_labels, pseudo_labels)
            base_indices = (
                (true_labels < 0) * 4 + view * 2 + labels.clip(0)
            ) * _HASH_BUCKETS
            sums += np.bincount(
                base_indices[rows] + buckets, values * (labels >= 0)[rows], len(sums)
            )
    flat_indices = np.flatnonzero(sums)
    yield pa.record_batch([flat_indices, sums[flat_indices]], ["cell", "amount"])


def _calibrate(
    weights: np.ndarray, calibration_df: DataFrame
) -> tuple[_Model, list[float]]:
    """Return the calibrated model, and the intercept and weights combining its views' log-odds."""
    uncalibrated = _Model(weights, np.array([[0.0, 1.0]] * len(_VIEWS)))
    scored = (
        _with_log_odds(calibration_df, uncalibrated).select("label", *_VIEWS).toArrow()
    )
    labels, *margins = (column.to_numpy() for column in scored.columns)
    coefficients = np.array(
        [fit_logistic(margin, labels, (0.0, 1.0)) for margin in margins]
    )
    log_odds = coefficients[:, :1] + coefficients[:, 1:] * np.array(margins)
    ensemble_weights = fit_logistic(log_odds.T, labels, (0.0, 0.5, 0.5))
    return replace(uncalibrated, calibration=coefficients), ensemble_weights.tolist()


def _with_log_odds(features: DataFrame, model: _Model) -> DataFrame:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            full_batch[rows]
            for full_batch in batches
            for rows in iter_slices(full_batch["buckets"])
        ):
            columns = [
                batch["doc_id"].cast(pa.int64()),
                batch["label"],
                *model.log_odds(batch),
            ]
            yield pa.record_batch(columns, ["doc_id", "label", *_VIEWS])

    return features.mapInArrow(
        score_batches, "doc_id long, label int, text double, metadata double"
    )
