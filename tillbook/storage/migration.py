"""Migrate an installation from one database per tenant to shared multi-tenant tables."""

from functools import partial

from pyspark.sql import DataFrame

from tillbook.functions.sql import aliased_columns
from tillbook.operators.directory import get_tenants
from tillbook.operators.unions import union_with_labels
from tillbook.schemas import DATABASES, HEADERS
from tillbook.sources.tables import Tables
from tillbook.storage.databases import MASTER_TABLES, TenantDatabases
from tillbook.storage.scratch import run_concurrently, write_by_tenant, write_table

ROW_COUNTS = "row_counts"


def import_databases(
    server_databases: DataFrame, databases: TenantDatabases, target: str
) -> Tables:
    """Copy every tenant's tables to the new data folder ``target`` without modifying the source databases.

    Also write a ``row_counts`` table with ``n_in_database`` and ``n_copied`` per tenant and table.
    """
    spark = server_databases.sparkSession
    tenants = get_tenants(
        write_table(server_databases, f"{target}/{DATABASES.name}.parquet")
    )
    source_dfs = {
        table: databases.read(tenants, table) for table in MASTER_TABLES
    } | databases.ledger(tenants).by_table()
    tables_to_rebalance = (*MASTER_TABLES, HEADERS)
    writes = (
        partial(
            write_by_tenant,
            df,
            f"{target}/{table.name}.parquet",
            rebalance=table in tables_to_rebalance,
        )
        for table, df in source_dfs.items()
    )
    copied_dfs = dict(
        zip((table.name for table in source_dfs), run_concurrently(spark, *writes))
    )

    copied_rows = union_with_labels(
        "table_name", {name: df.select("tenant") for name, df in copied_dfs.items()}
    )
    copied_counts = copied_rows.groupBy("tenant", "table_name").agg(
        *aliased_columns(n_copied="count(*)")
    )
    row_counts = databases.row_counts(tenants, list(source_dfs)).join(
        copied_counts, ["tenant", "table_name"], "left"
    )
    write_table(row_counts.fillna(0), f"{target}/{ROW_COUNTS}.parquet")
    return Tables(spark, target)
