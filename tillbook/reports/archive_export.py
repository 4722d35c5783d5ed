"""Export the archived XML documents for accountants, partitioned by company and month."""

from functools import partial

from pyspark.sql import DataFrame

from tillbook.functions.amounts import total
from tillbook.functions.sql import aliased_columns
from tillbook.functions.times import to_local_date, format_month
from tillbook.operators.directory import COMPANY_KEY
from tillbook.operators.partitioning import repartition_if_small
from tillbook.operators.payloads import parse_payloads, decode_base64_expr
from tillbook.operators.rows import VOID_STATUS
from tillbook.operators.sales import join_headers
from tillbook.storage.scratch import run_concurrently, staged, write_table

BUNDLE_KEY = [*COMPANY_KEY, "month"]


def export_archive(headers: DataFrame, archive: DataFrame, target: str) -> DataFrame:
    """Write three new tables under ``target`` and return the manifest.

    ``documents`` is partitioned by tenant, company and business month and holds each document's
    original signed bytes. ``unreadable`` lists the documents that could not be read, and
    ``manifest`` counts both per partition.
    """
    derived_columns = aliased_columns(
        month=f"coalesce({format_month(to_local_date('datanf'))}, 'unknown')",
        xml=f"if(fault IS NULL, {decode_base64_expr('nfxml')}, NULL)",
        payload="if(fault IS NULL, NULL, nfxml)",
    )
    parsed = parse_payloads(
        join_headers(repartition_if_small(archive), headers), "nfxml"
    )
    export_rows = parsed.select(
        *COMPANY_KEY, "idvenda", "chave", "status", "fault", *derived_columns
    )
    aggregates = aliased_columns(
        n_documents="count(n_bytes)",
        n_voids=f"count(n_bytes) FILTER (WHERE status = '{VOID_STATUS}')",
        xml_bytes=total("n_bytes", "bigint"),
        n_unreadable="count(fault)",
    )
    with staged(export_rows.selectExpr("*", "length(xml) AS n_bytes")) as documents:
        readable = documents.filter("fault IS NULL").select(
            *BUNDLE_KEY, "idvenda", "chave", "status", "xml"
        )
        unreadable = documents.filter("fault IS NOT NULL").select(
            *BUNDLE_KEY, "idvenda", "chave", "fault", "payload"
        )
        *_, manifest = run_concurrently(
            archive.sparkSession,
            partial(
                readable.hint("rebalance", *BUNDLE_KEY)
                .write.partitionBy(*BUNDLE_KEY)
                .parquet,
                f"{target}/documents",
            ),
            partial(write_table, unreadable, f"{target}/unreadable"),
            partial(
                write_table,
                documents.groupBy(*BUNDLE_KEY).agg(*aggregates),
                f"{target}/manifest",
            ),
        )
    return manifest
