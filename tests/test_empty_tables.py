"""Tests for jobs with a step that could fail on empty tables, as found in a new installation."""

import pytest

from tests.support.dataset import Dataset
from tillbook.plans import catalogue, models, reports


@pytest.mark.parametrize(
    "job",
    [
        reports.approx_heavy_codes,
        reports.fiscal_bookkeeping_file,
        reports.frequent_bundles,
        catalogue.product_identity_clusters,
        models.basket_segments,
    ],
)
def test_job_returns_empty_result_for_empty_tables(spark, tmp_path, job):
    assert job(spark, Dataset.write(tmp_path).folder).collect() == []
