"""Defines the document key and helpers for joining operator results back to documents.

Operators work on narrow rows that identify a document by its ``doc_id`` and a hash of its text.
An id may therefore be null or duplicated: rows are the same document only if both id and text match.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, xxhash64

from tillbook.functions.sql import comma_join
from tillbook.operators.partitioning import broadcast_if_small, repartition_if_small
from tillbook.session import default_setting, apply_runtime_settings
from tillbook.storage.scratch import stage

DOCUMENT_KEY = ("doc_id", "text_hash")


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    return apply_runtime_settings(spark).read.parquet(f"{directory}/{name}.parquet")


def select_keyed_texts(documents: DataFrame, *exprs: str) -> DataFrame:
    """Select the document key, ``text`` (empty if null) and ``exprs``, repartitioning small inputs for parallelism."""
    return repartition_if_small(
        documents.selectExpr(
            "doc_id",
            "xxhash64(text) AS text_hash",
            "coalesce(text, '') AS text",
            *exprs,
        )
    )


def evaluate_once(**expressions: str) -> Column:
    """Build ``select`` columns that are not re-evaluated for each downstream filter, array element or exploded row."""
    return expr(
        f"inline(array(struct({comma_join(f'{value} AS {name}' for name, value in expressions.items())})))"
    )


def settle(df: DataFrame) -> DataFrame:
    """Stage a DataFrame and clean up the shuffle files used to compute it, which will not be read again."""
    with default_setting(
        df.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        return stage(df)


def lookup(staged_df: DataFrame) -> DataFrame:
    """Prepare a staged table for a join: broadcast it if its files are small, otherwise shuffle it."""
    return broadcast_if_small(staged_df, staged_df)


def join_findings(documents: DataFrame, findings: DataFrame, how: str) -> DataFrame:
    """Join documents to a staged table on the document key. Texts are shuffled only if it is too large to broadcast."""
    same_id = documents["doc_id"].eqNullSafe(findings["doc_id"])
    same_text = xxhash64(documents["text"]) == findings["text_hash"]
    return documents.join(lookup(findings), same_id & same_text, how)


def exclude_documents(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents whose key is not in ``rejected``, preserving all columns."""
    return join_findings(
        documents, settle(rejected.select(*DOCUMENT_KEY).distinct()), "left_anti"
    )


def deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Deduplicate on ``doc_id`` and ``text``. Only rows with a duplicate id are shuffled."""
    duplicate_ids = settle(
        documents.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return documents
    same_id = documents["doc_id"].eqNullSafe(duplicate_ids["doc_id"])
    deduplicated = documents.join(duplicate_ids, same_id, "left_semi").dropDuplicates(
        ["doc_id", "text"]
    )
    return documents.join(duplicate_ids, same_id, "left_anti").union(deduplicated)
