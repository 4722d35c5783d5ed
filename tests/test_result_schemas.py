"""Tests for each job's output schema (column names, order and types) and key uniqueness."""

from concurrent.futures import ThreadPoolExecutor
from configparser import ConfigParser
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from tillbook.cli import discover_jobs

EXPECTED_SCHEMAS = ConfigParser()
EXPECTED_SCHEMAS.read(Path(__file__).parent / "support" / "result_schemas.ini")


@pytest.fixture(scope="module")
def results(spark, messy):
    """Run the jobs concurrently, since query planning dominates their runtime on small tables."""

    def run_job(name):
        result_df = discover_jobs()[name](spark, messy.folder)
        return result_df.schema, result_df.collect()

    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_job, name) for name in EXPECTED_SCHEMAS.sections()
        }


@pytest.mark.parametrize("name", EXPECTED_SCHEMAS.sections())
def test_job_output_has_expected_schema_and_unique_keys(results, name):
    schema, rows = results[name].result()
    assert (
        schema.simpleString()
        == StructType.fromDDL(EXPECTED_SCHEMAS[name]["columns"]).simpleString()
    )
    if key := EXPECTED_SCHEMAS[name].get("key"):
        assert len(
            {tuple(row[column] for column in key.split(", ")) for row in rows}
        ) == len(rows)
