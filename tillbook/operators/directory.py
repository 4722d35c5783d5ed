"""Identify tenant databases and map feeds to the companies that own them."""

from pyspark.sql import DataFrame

from tillbook.functions.sql import aliased_columns
from tillbook.operators.partitioning import broadcast_if_small
from tillbook.operators.unions import union_with_labels
from tillbook.schemas import Directory

# Name prefix of tenant databases, and the equipment code of terminals that report through the feeds.
TENANT_PREFIX = "DB-SL-"
FEED_EQUIPMENT = 3

COMPANY_KEY = ["tenant", "idempresa"]


def get_tenants(databases: DataFrame) -> DataFrame:
    """Return a server's ``tenant`` database names, excluding templates and names without the exact prefix."""
    is_tenant = f"NOT datistemplate AND startswith(datname, '{TENANT_PREFIX}')"
    return databases.filter(is_tenant).selectExpr("datname AS tenant")


def filter_to_tenants(df: DataFrame, databases: DataFrame) -> DataFrame:
    """Keep only the rows that belong to a tenant database."""
    return df.join(get_tenants(databases), "tenant", "left_semi")


def build_tenant_inventory(
    databases: DataFrame, companies: DataFrame, products: DataFrame, headers: DataFrame
) -> DataFrame:
    """Return company, product and header counts and the latest sale time per tenant, including empty tenants."""
    source_dfs = {
        "listing": get_tenants(databases),
        "company": companies.select("tenant"),
        "product": products.select("tenant"),
        "header": headers.select("tenant", "data"),
    }
    tenant_aggs = aliased_columns(
        is_listed="bool_or(holding = 'listing')",
        n_companies="count_if(holding = 'company')",
        n_products="count_if(holding = 'product')",
        n_headers="count_if(holding = 'header')",
        last_sale_at="max(data)",
    )
    return (
        union_with_labels("holding", source_dfs)
        .groupBy("tenant")
        .agg(*tenant_aggs)
        .filter("is_listed")
        .drop("is_listed")
    )


def build_terminal_roster(
    databases: DataFrame, companies: DataFrame, terminals: DataFrame
) -> DataFrame:
    """Return the tenant terminals that send receipts through the feeds, with their company's tax ID."""
    feed_terminals = filter_to_tenants(
        filter_feed_terminals(terminals), databases
    ).withColumnRenamed("idempresa", "id")
    return feed_terminals.join(companies, ["tenant", "id"]).select(
        "tenant", "id", "cnpj", "caixa", "serial"
    )


def filter_feed_terminals(terminals: DataFrame) -> DataFrame:
    return terminals.filter(f"equipamento = {FEED_EQUIPMENT}")


def get_remote_ids(remote_companies: DataFrame) -> DataFrame:
    """Map each ``cnpj`` to its ``remote_id`` in the feed service."""
    return remote_companies.selectExpr("cnpj", "empresa.id AS remote_id")


def get_feed_owners(directory: Directory) -> DataFrame:
    """Return the ``n_owners`` companies that load each remote ID's feeds, one row each regardless of terminal count."""
    companies = directory.companies.withColumnRenamed("id", "idempresa")
    return (
        filter_to_tenants(companies, directory.databases)
        .join(filter_feed_terminals(directory.terminals), COMPANY_KEY, "left_semi")
        .join(get_remote_ids(directory.remote_companies), "cnpj")
        .selectExpr("*", "count(*) OVER (PARTITION BY remote_id) AS n_owners")
    )


def join_feed_owners(df: DataFrame, directory: Directory) -> DataFrame:
    """Join each row to every owner of its ``remote_id``, adding ``tenant``, ``idempresa`` and ``cnpj``.

    Ownership is determined only by the feed; the issuer named in a document is ignored. There is at
    most one owner row per company, so the companies table bounds the broadcast size.
    """
    return df.join(
        broadcast_if_small(get_feed_owners(directory), directory.companies), "remote_id"
    )
