import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import EDGE_CASE_ROWS, documents, create_df, generate_text
from tillbook.llm import jobs
from tillbook.llm.quality_classifier import (
    STATISTIC_NAMES,
    fit_quality_model,
    fit_isotonic_curve,
    score_quality,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_predicts_holdout_labels_without_leakage(spark, sample_folder, tmp_path):
    labels_df = spark.read.parquet(f"{sample_folder}/labels.parquet")
    spark.read.parquet(f"{sample_folder}/documents.parquet").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels_df.filter(f"NOT {jobs.HOLDOUT_CONDITION}").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    scores, scores_without_holdout_labels = (
        sorted(jobs.quality_scores(spark, folder).collect())
        for folder in (sample_folder, tmp_path)
    )
    assert [row.score for row in scores] == pytest.approx(
        [row.score for row in scores_without_holdout_labels], abs=1e-6
    )

    labels_by_id = {row.doc_id: row.quality for row in labels_df.collect()}
    holdout_pairs = [
        (row.predicted, labels_by_id[row.doc_id])
        for row in scores
        if row.held_out and row.doc_id in labels_by_id
    ]
    assert np.mean([predicted == label for predicted, label in holdout_pairs]) > max(
        0.95, np.mean([label for _, label in holdout_pairs])
    )


def test_aggregated_normal_equations_give_ridge_solution_for_nonlinear_problem(
    spark, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    points = np.pad(
        np.random.default_rng(1).normal(size=(600, 2)),
        ((0, 0), (0, len(STATISTIC_NAMES) - 2)),
    )
    in_circle = (np.linalg.norm(points, axis=1) < 1.2).astype(int)
    statistics_df = spark.createDataFrame(
        list(enumerate(points.tolist())), "doc_id bigint, statistics array<double>"
    )
    labels_df = spark.createDataFrame(
        list(enumerate(in_circle[:400].tolist())), LABELS_SCHEMA
    )
    model = fit_quality_model(
        statistics_df, labels_df, n_features=64, bandwidth=1.0, ridge=0.1
    )

    features = model.features(pa.array(points[:400].tolist()))
    assert (features.T @ features + 0.1 * np.eye(65)) @ model.weights == pytest.approx(
        features.T @ in_circle[:400]
    )
    scores = np.array(
        [row.score for row in sorted(model.score(statistics_df).collect())]
    )
    assert np.mean((scores[400:] > 0.5) == in_circle[400:]) > 0.93


def test_isotonic_regression_matches_max_min_formula():
    rng = np.random.default_rng(2)
    counts = rng.integers(1, 9, 25)
    totals = rng.binomial(counts, np.linspace(0, 1, 25))
    expected = [
        max(
            min(
                totals[low:high].sum() / counts[low:high].sum()
                for high in range(i + 1, 26)
            )
            for low in range(i + 1)
        )
        for i in range(25)
    ]
    assert fit_isotonic_curve(zip(range(25), totals, counts))[1] == pytest.approx(
        expected
    )


def test_edge_case_rows_and_labels_yield_valid_probabilities(spark):
    rows = [
        (n, generate_text(n) if n % 2 else "buy now!!! " * n) for n in range(1, 40)
    ] + EDGE_CASE_ROWS
    labels = [(n, n % 2) for n in range(1, 40)] + [
        (1, 0),
        (3, None),
        (None, 1),
        (900, 0),
        (12345, 1),
    ]
    result = score_quality(
        documents(spark, rows), create_df(spark, labels, LABELS_SCHEMA)
    ).collect()
    scores = dict(result)
    assert len(result) == len(rows) and all(0 <= row.score <= 1 for row in result)
    assert scores[900] == scores[901] and scores[907] > 0.7 > 0.3 > scores[20]


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 1.0)])
def test_empty_or_single_class_labels_yield_constant_score(spark, labels, score):
    result_df = score_quality(
        documents(spark, [(1, "a"), (2, "b c"), (3, None)]),
        create_df(spark, labels, LABELS_SCHEMA),
    )
    assert [row.score for row in result_df.collect()] == [score] * 3


def test_empty_input_returns_no_scores(spark):
    assert score_quality(
        documents(spark, []), create_df(spark, [(1, 1)], LABELS_SCHEMA)
    ).isEmpty()
