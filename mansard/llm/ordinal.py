"""A quality classifier for graded ratings: ordinal regression with a cumulative logit link.

In the model of McCullagh, "Regression models for ordinal data" (1980), all grades share one weight
per hashed text feature, and differ only in ordered thresholds:

    P(grade >= k) = sigmoid(weights . features - threshold[k])

A single score per text therefore gives both an expected grade for ranking and the probability of
reaching any given grade for filtering.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mansard.llm.arrays import chunk_batches, to_list_array, chunk_texts
from mansard.llm.features import FEATURES, SparseMatrix, extract_text_features
from mansard.llm.lbfgs import minimize
from mansard.scratch import stage, staging_scope

# Training sample limits: the number of texts and the total number of sparse feature entries.
MAX_TRAINING_ROWS = 15_000
MAX_TRAINING_CELLS = 10_000_000

_BATCH_ROWS = 250
_ITERATIONS = 80
_PENALTY = 1e-3
_SIGNIFICANT_Z = 3.5
_PRIOR_TEXTS = 10


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted ordinal regression model.

    ``thresholds[k]`` separates ``grades[k]`` from ``grades[k + 1]``. Both arrays are ascending.
    """

    grades: np.ndarray
    thresholds: np.ndarray
    columns: np.ndarray
    weights: np.ndarray

    def tails(self, texts: pa.Array) -> np.ndarray:
        """Return the tail probability P(grade >= k) for each text and grade k."""
        dense_weights = np.zeros(FEATURES, np.float32)
        dense_weights[self.columns] = self.weights
        scores = []
        for chunk in chunk_texts(texts):
            features = extract_text_features(chunk)
            has_words = np.bincount(features.rows, minlength=len(chunk)) > 0
            scores.append(np.where(has_words, features.times(dense_weights), -np.inf))
        tail_probs = _sigmoid(np.concatenate(scores)[:, None] - self.thresholds)
        return np.column_stack([np.ones(len(texts)), tail_probs])

    def rate(
        self, docs: DataFrame, min_grade: int, min_probability: float = 0.5
    ) -> DataFrame:
        """Add ``expected_grade``, the ``tail_probability`` of ``min_grade`` or more, and ``kept``.

        Each row is scored on its full text regardless of its ID. Text that is null or has no words
        gets the lowest grade with probability 1. A model trained on no ratings returns nulls and
        keeps every row. Existing columns with these names are overwritten.
        """
        grade_deltas = np.diff(self.grades, prepend=0)
        min_grade_mask = np.diff(self.grades >= min_grade, prepend=False)

        @F.arrow_udf("expected double, tail double")
        def predict(texts: pa.Array) -> pa.Array:
            tail_probs = self.tails(texts)
            outputs = {
                "expected": tail_probs @ grade_deltas,
                "tail": tail_probs @ min_grade_mask,
            }
            return pa.record_batch(outputs).to_struct_array()

        prediction = (
            predict("text")
            if len(self.grades)
            else F.lit(None).cast(predict.returnType)
        )
        return docs.withColumns(
            {
                "expected_grade": prediction["expected"],
                "tail_probability": prediction["tail"],
                "kept": F.coalesce(prediction["tail"] >= min_probability, F.lit(True)),
            }
        )


def fit_ordinal_model(
    docs: DataFrame,
    ratings: DataFrame,
    *,
    max_rows: int = MAX_TRAINING_ROWS,
    max_cells: int = MAX_TRAINING_CELLS,
) -> OrdinalModel:
    """Fit a model to ``ratings``, which has ``doc_id`` and a low-cardinality integer ``grade``.

    The training sample is selected by ID hash and capped at ``max_rows`` rated texts and
    ``max_cells`` total feature entries. Ratings with a null in either column or no matching
    document are ignored. Multiple ratings of the same document each count.
    """
    grades = ratings.select("doc_id", F.col("grade").cast("long")).dropna()
    matched = grades.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled = (
        matched.withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw", "grade")
        .limit(max_rows)
    )
    training_df = docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
    schema = "draw long, grade long, columns array<int>, values array<float>"
    with staging_scope():
        features_df = stage(training_df.mapInArrow(_with_features, schema))
        # At most max_rows ratings are sampled, which bounds the broadcast above and this collect.
        cell_counts = sorted(
            features_df.groupBy("draw").agg(F.sum(F.size("columns") + 1)).collect()
        )
        cutoff = np.searchsorted(
            np.cumsum([size for _, size in cell_counts]), max_cells, side="right"
        )
        if cutoff < len(cell_counts):
            features_df = features_df.filter(F.col("draw") < cell_counts[cutoff].draw)
        return _fit(features_df.orderBy("draw", "grade").toArrow())


def _with_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches):
        features = extract_text_features(batch["text"])
        row_order = np.argsort(features.rows, kind="stable")
        sizes = np.bincount(features.rows, minlength=len(batch))
        yield pa.record_batch(
            {
                "draw": batch["draw"],
                "grade": batch["grade"],
                "columns": to_list_array(
                    features.columns[row_order].astype(np.int32), sizes
                ),
                "values": to_list_array(features.values[row_order], sizes),
            }
        )


def _fit(sample: pa.Table) -> OrdinalModel:
    grades, level = np.unique(sample["grade"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return OrdinalModel(grades, np.empty(0), np.empty(0, np.int64), np.empty(0))
    scales = _feature_scales(sample, level)
    selected = np.flatnonzero(scales)
    batches = [
        _scale_features(features, scales, selected)
        for _, features in _iter_batches(sample)
    ]
    batch_ends = np.cumsum([features.height for features in batches])

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the L2-regularised negative log-likelihood and its gradient."""
        weights, gaps = np.split(parameters, [len(selected)])
        bounds = np.concatenate([[-np.inf], _gaps_to_thresholds(gaps), [np.inf]])
        scores = np.concatenate([features.times(weights) for features in batches])
        p_at_least = _sigmoid(scores - bounds[level])
        p_above = _sigmoid(scores - bounds[level + 1])
        likelihood = np.maximum(p_at_least - p_above, 1e-12)

        weight_grad = _PENALTY * weights
        for features, score_grad in zip(
            batches, np.split(p_at_least + p_above - 1, batch_ends)
        ):
            weight_grad += features.transposed_times(score_grad, len(selected))
        threshold_grad = (
            np.bincount(level, p_at_least * (1 - p_at_least) / likelihood)[1:]
            - np.bincount(level, p_above * (1 - p_above) / likelihood)[:-1]
        )
        gap_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
            1, _sigmoid(gaps[1:])
        )
        loss = -np.log(likelihood).sum() + _PENALTY / 2 * (weights @ weights)
        return loss, np.concatenate([weight_grad, gap_grad])

    solution = minimize(
        loss_and_gradient, np.zeros(len(selected) + len(grades) - 1), _ITERATIONS
    )
    weights, gaps = np.split(solution, [len(selected)])
    return OrdinalModel(
        grades, _gaps_to_thresholds(gaps), selected, weights * scales[selected]
    )


def _gaps_to_thresholds(gaps: np.ndarray) -> np.ndarray:
    """Build ascending thresholds, starting at ``gaps[0]`` and adding each later gap's softplus."""
    return np.cumsum(np.append(gaps[0], np.logaddexp(0, gaps[1:])))


def _iter_batches(sample: pa.Table) -> Iterator[tuple[slice, SparseMatrix]]:
    """Yield the row slice and features of each batch. Batching keeps temporary arrays small."""
    for offset in range(0, len(sample), _BATCH_ROWS):
        rows = slice(offset, offset + _BATCH_ROWS)
        columns, values = (
            sample[name][rows].combine_chunks() for name in ("columns", "values")
        )
        coo_arrays = columns.value_parent_indices(), columns.flatten(), values.flatten()
        yield rows, SparseMatrix(
            len(columns), *(array.to_numpy() for array in coo_arrays)
        )


def _feature_scales(sample: pa.Table, level: np.ndarray) -> np.ndarray:
    """Score each feature by its strongest association with a grade, or 0 if not significant.

    This is similar to Wang and Manning, "Baselines and bigrams" (2012). Scaling features by this
    score weakens regularisation for rare but predictive words, such as insults, without doing so
    for the many uninformative rare words.
    """
    priors = np.bincount(level) / len(level)
    counts_by_grade = np.zeros((len(priors), FEATURES), np.int32)
    for rows, features in _iter_batches(sample):
        flat_indices = level[rows][features.rows] * FEATURES + features.columns
        np.add.at(counts_by_grade.ravel(), flat_indices, np.int32(1))

    doc_freq = counts_by_grade.sum(axis=0)
    max_deviation = np.zeros(FEATURES)
    for observed, prior in zip(counts_by_grade, priors):
        deviation = np.abs(observed - prior * doc_freq) / np.sqrt(prior * (1 - prior))
        np.maximum(max_deviation, deviation, out=max_deviation)
    return np.maximum(max_deviation - _SIGNIFICANT_Z * np.sqrt(doc_freq), 0) / (
        doc_freq + _PRIOR_TEXTS
    )


def _scale_features(
    features: SparseMatrix, scales: np.ndarray, selected: np.ndarray
) -> SparseMatrix:
    """Scale the features and keep only the selected columns."""
    mask = scales[features.columns] > 0
    columns = features.columns[mask]
    return SparseMatrix(
        features.height,
        features.rows[mask].astype(np.int16),
        np.searchsorted(selected, columns).astype(np.int32),
        (features.values[mask] * scales[columns]).astype(np.float32),
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
