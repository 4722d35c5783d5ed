"""Document quality scoring using kernel ridge regression on text statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate the Gaussian kernel with an inner product,
so each partition computes partial sums of the normal equations and only the fixed-size total is
collected. The ridge scores are then calibrated with isotonic regression. Calibration uses each training
row's leave-one-out score, which has a closed form, so no holdout set is needed.
"""

import math
import string
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillbook.functions.sql import comma_join, aliased_columns
from tillbook.llm.corpus import settle
from tillbook.llm.workers import map_texts
from tillbook.operators.partitioning import repartition_if_small

CALIBRATION_BINS = 1000
BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "sentence_marks": ".,;:?",
    "exclamations": "!",
    "symbols": "#$%&*+/<=>@\\^_`{|}~",
}
STATISTIC_NAMES = (
    "log_words",
    "log_word_length",
    "log_line_words",
    "distinct_words",
    "top_word",
    "distinct_word_pairs",
    "distinct_lines",
    *BYTE_CLASSES,
)
_BYTE_CLASS_MATRIX = np.array(
    [[chr(byte) in chars for byte in range(256)] for chars in BYTE_CLASSES.values()],
    float,
)


@dataclass(frozen=True)
class FourierFeatures:
    """Maps text statistics to random Fourier features that approximate the kernel, plus an intercept term."""

    centre: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    def __call__(self, statistics: pa.ListArray) -> np.ndarray:
        centred = (
            statistics.flatten().to_numpy().reshape(-1, len(self.centre)) - self.centre
        )
        features = math.sqrt(2 / len(self.phases)) * np.cos(
            centred @ self.frequencies + self.phases
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression weights and a calibration curve mapping ``raw_scores`` to ``probabilities``."""

    features: FourierFeatures
    weights: np.ndarray
    raw_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics_df: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score`` (the probability of label 1) for each row from ``compute_text_statistics``."""

        def score_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                predictions = self.features(batch["statistics"]) @ self.weights
                scores = np.interp(predictions, self.raw_scores, self.probabilities)
                yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

        schema = statistics_df.selectExpr("doc_id", "0D AS score").schema
        return statistics_df.select("doc_id", "statistics").mapInArrow(
            score_batches, schema
        )


def score_quality(
    documents_df: DataFrame, labels_df: DataFrame, **options
) -> DataFrame:
    """Fit a model to ``labels_df`` (``doc_id``, ``quality``) and return ``doc_id`` and ``score`` for every document.

    Each document is scored on its full text alone, regardless of length, so identical texts get the
    same score. Null text is treated as empty. Duplicate rows and rows with null ids are all scored,
    and other columns are ignored. See ``fit_quality_model`` for label edge cases.
    """
    statistics_df = settle(compute_text_statistics(documents_df))
    return fit_quality_model(statistics_df, labels_df, **options).score(statistics_df)


def compute_text_statistics(documents_df: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a ``statistics`` array in ``STATISTIC_NAMES`` order."""
    return map_texts(
        repartition_if_small(documents_df.select("doc_id", "text")),
        ["text"],
        _compute_row_statistics,
        "statistics array<double>",
    )


def fit_quality_model(
    statistics_df: DataFrame,
    labels_df: DataFrame,
    n_features: int = 256,
    bandwidth: float = 3.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on all labelled rows. The kernel ``bandwidth`` is in standard deviations of the statistics.

    Labels with a null id or quality are ignored, and multiple labels for the same id are averaged.
    With no labels, every score is 0.5; with a single class, every score equals that class's label.
    """
    targets_df = (
        labels_df.filter("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(*aliased_columns(target="avg(double(quality))"))
    )
    training_df = settle(
        statistics_df.join(targets_df, "doc_id").select("statistics", "target")
    )
    feature_map = _sample_fourier_features(training_df, n_features, bandwidth, seed)
    equations = _build_normal_equations(training_df, feature_map)
    # Avoid ``inv``: OpenBLAS's multithreaded LU can deadlock after a fork, and starting Spark forks the process.
    eigenvalues, eigenvectors = np.linalg.eigh(equations[:, :-1])
    inverse = eigenvectors / (eigenvalues + ridge) @ eigenvectors.T
    weights = inverse @ equations[:, -1]
    return QualityModel(
        feature_map,
        weights,
        *fit_isotonic_curve(
            _build_score_histogram(training_df, feature_map, weights, inverse)
        ),
    )


def fit_isotonic_curve(
    bins: Iterable[tuple[float, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool-adjacent-violators on ascending (score, target sum, count) bins and return the curve's points."""
    scores, pools = [], []
    for score, total, count in bins:
        scores.append(score)
        pool = np.array([total, count, 1.0])
        while pools and pools[-1][0] * pool[1] > pool[0] * pools[-1][1]:
            pool += pools.pop()
        pools.append(pool)
    probabilities = [
        total / count for total, count, n_bins in pools for _ in range(int(n_bins))
    ]
    return np.array(scores or [0.0]), np.array(probabilities or [0.5])


def _sample_fourier_features(
    training_df: DataFrame, n_features: int, bandwidth: float, seed: int
) -> FourierFeatures:
    def build_agg_expr(agg_function: str) -> str:
        return f"array({comma_join(f'coalesce({agg_function}(statistics[{i}]), 0)' for i in range(len(STATISTIC_NAMES)))})"

    mean, stddev = map(
        np.array,
        training_df.selectExpr(
            build_agg_expr("avg"), build_agg_expr("stddev_pop")
        ).first(),
    )
    scale = bandwidth * np.where(stddev > 1e-9, stddev, 1.0)
    rng = np.random.default_rng(seed)
    frequencies = (
        rng.standard_normal((len(STATISTIC_NAMES), n_features)) / scale[:, None]
    )
    return FourierFeatures(mean, frequencies, rng.uniform(0, 2 * math.pi, n_features))


def _build_normal_equations(
    training_df: DataFrame, feature_map: FourierFeatures
) -> np.ndarray:
    """Return the Gram matrix ``X.T @ X`` with ``X.T @ y`` appended as the last column."""
    shape = (len(feature_map.phases) + 1, len(feature_map.phases) + 2)

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            features = feature_map(batch["statistics"])
            sums += features.T @ np.column_stack([features, batch["target"].to_numpy()])
        yield pa.record_batch({"row": np.arange(len(sums)), "sums": list(sums)})

    partial_sums_df = training_df.mapInArrow(
        sum_partition, "row bigint, sums array<double>"
    )
    equations = np.zeros(shape)
    for row, sums in (
        partial_sums_df.groupBy("row")
        .agg(Summarizer.sum(array_to_vector(col("sums"))))
        .collect()
    ):
        equations[row] = sums.toArray()
    return equations


def _build_score_histogram(
    training_df: DataFrame,
    feature_map: FourierFeatures,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> list:
    """Group leave-one-out scores into a fixed number of bins and return sorted (score, target sum, count) rows."""

    def score_leave_one_out(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = feature_map(batch["statistics"])
            target = batch["target"].to_numpy()
            leverage = (features @ inverse * features).sum(axis=1)
            scores = np.clip(
                (features @ weights - leverage * target) / (1 - leverage), 0, 1
            )
            yield pa.record_batch(
                {
                    "score": np.round(scores * CALIBRATION_BINS) / CALIBRATION_BINS,
                    "target": target,
                }
            )

    scored_df = training_df.mapInArrow(
        score_leave_one_out, "score double, target double"
    )
    return sorted(
        scored_df.groupBy("score").agg(F.sum("target"), F.count("*")).collect()
    )


def _compute_row_statistics(text: bytes) -> tuple[list[float]]:
    words = text.lower().split()
    if not words:
        return ([0.0] * len(STATISTIC_NAMES),)
    word_counts = Counter(words)
    lines = list(filter(bytes.strip, text.split(b"\n")))
    class_counts = _BYTE_CLASS_MATRIX @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    return (
        [
            math.log(len(words)),
            math.log(len(text) / len(words)),
            math.log(len(words) / len(lines)),
            len(word_counts) / len(words),
            max(word_counts.values()) / len(words),
            (len(set(zip(words, words[1:]))) + 1) / len(words),
            len(set(lines)) / len(lines),
            *np.sqrt(class_counts / len(text)).tolist(),
        ],
    )
