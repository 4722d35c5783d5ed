"""Detect catalogue defects, measure their sales impact and fix those that block the load."""

from pyspark.sql import DataFrame, GroupedData

from tillbook.functions.amounts import coalesce_zero, total
from tillbook.functions.sql import explode_matching_labels, comma_join, aliased_columns
from tillbook.functions.values import is_digits
from tillbook.operators import rows
from tillbook.schemas import MONEY_TOTAL, PRODUCTS, TAX_PROFILES, Catalogue

PRODUCT_KEY = ["tenant", "id"]

IS_BARCODE = is_digits("codproduto", 13)
_IS_GOODS_CLASS = is_digits("ncm", 8)


def find_unknown_codes(documents: DataFrame, products: DataFrame) -> DataFrame:
    """Summarise the unmatched product codes whose lines the load drops, using each sale's latest receipt.

    A null code is reported as an empty string.
    """
    sold_items = rows.items(
        rows.get_latest_sales(documents, "tenant", "data", "items"), "data"
    )
    metrics = aliased_columns(
        n_items="count(*)",
        n_sales="count(DISTINCT idvenda)",
        amount=total("subtotal"),
        first_sold="min(data)",
        last_sold="max(data)",
    )
    return (
        rows.find_unmatched_items(sold_items, products)
        .groupBy("tenant", *aliased_columns(cprod="coalesce(cprod, '')"))
        .agg(*metrics)
    )


def find_product_defects(catalogue: Catalogue, active_lines: DataFrame) -> DataFrame:
    """Return one row per product and defect that fails receipts or leaves lines untaxed, with the product's revenue."""
    code_key = ["tenant", "codproduto"]
    profile_aggregations = aliased_columns(
        n_profiles="count(*)",
        lacks_rate="bool_or(aliquotaicms IS NULL OR aliquotapis IS NULL OR aliquotacofins IS NULL)",
        has_bad_class=f"bool_or(ncm IS NULL OR NOT {_IS_GOODS_CLASS})",
    )
    defect_expr = explode_matching_labels(
        no_code="coalesce(codproduto, '') = ''",
        duplicate_code="codproduto != '' AND n_namesakes > 1",
        no_profile="n_profiles IS NULL",
        several_profiles="n_profiles > 1",
        missing_rate="lacks_rate",
        bad_ncm="has_bad_class",
    )
    duplicate_codes = (
        catalogue.products.groupBy(*code_key)
        .agg(*aliased_columns(n_namesakes="count(*)"))
        .filter("n_namesakes > 1")
    )
    return (
        catalogue.products.join(
            _group_by_product(catalogue.profiles).agg(*profile_aggregations),
            PRODUCT_KEY,
            "left",
        )
        .join(duplicate_codes, code_key, "left")
        .selectExpr(*PRODUCT_KEY, f"{defect_expr} AS defect", "codproduto")
        .join(
            active_lines.groupBy(*code_key).agg(*aliased_columns(sold="sum(subtotal)")),
            code_key,
            "left",
        )
        .selectExpr(
            *PRODUCT_KEY,
            "defect",
            "codproduto",
            f"{coalesce_zero('sold', MONEY_TOTAL)} AS revenue",
        )
    )


def with_goods_class(catalogue: Catalogue) -> DataFrame:
    """Add the ``ncm`` goods class to each product, or null unless its tax profiles have exactly one distinct class."""
    goods_classes = _group_by_product(catalogue.profiles).agg(
        *aliased_columns(ncm="if(min(ncm) = max(ncm), min(ncm), NULL)")
    )
    return catalogue.products.join(goods_classes, PRODUCT_KEY, "left")


def find_goods_class_conflicts(catalogue: Catalogue) -> DataFrame:
    """Return products whose goods class differs from the consensus for their barcode.

    The consensus is the class used by the most tenants. It requires at least two tenants and no tie.
    """
    classified = with_goods_class(catalogue).filter(f"{IS_BARCODE} AND ncm IS NOT NULL")
    votes = classified.groupBy("codproduto", "ncm").agg(
        *aliased_columns(votes="count(DISTINCT tenant)")
    )
    # Group by vote count to detect ties, which appear as multiple classes in the top group.
    consensus = (
        votes.groupBy("codproduto", "votes")
        .agg(*aliased_columns(n_tied="count(*)", ncm="min(ncm)"))
        .groupBy("codproduto")
        .agg(*aliased_columns(lead="max(struct(votes, n_tied, ncm))"))
        .filter("lead.votes >= 2 AND lead.n_tied = 1")
    )
    tenant_counts = classified.groupBy("codproduto").agg(
        *aliased_columns(n_tenants="count(DISTINCT tenant)")
    )
    return (
        classified.join(consensus.join(tenant_counts, "codproduto"), "codproduto")
        .filter("ncm != lead.ncm")
        .selectExpr(
            *PRODUCT_KEY,
            "codproduto",
            "ncm",
            "lead.ncm AS consensus_ncm",
            "lead.votes AS consensus_votes",
            "n_tenants",
        )
    )


def deduplicate_catalogue(catalogue: Catalogue) -> Catalogue:
    """Deduplicate products and tax profiles so that each product code joins to a single row.

    Keeps the product with the smallest id per code and the profile with the highest ICMS rate
    per product, which errs towards overpaying tax.
    """
    products_by_code = catalogue.products.groupBy(
        "tenant",
        "codproduto",
        *aliased_columns(uncoded="if(codproduto IS NULL, id, NULL)"),
    )
    min_id_product = aliased_columns(
        kept=f"min_by(struct({comma_join(PRODUCTS.columns)}), id)"
    )
    max_rate_profile = aliased_columns(
        kept=f"max(struct(aliquotaicms, struct({comma_join(TAX_PROFILES.columns)}) AS profile)).profile"
    )
    return Catalogue(
        products_by_code.agg(*min_id_product).select("kept.*"),
        _group_by_product(catalogue.profiles).agg(*max_rate_profile).select("kept.*"),
    )


def _group_by_product(profiles: DataFrame) -> GroupedData:
    return profiles.groupBy("tenant", *aliased_columns(id="idproduto"))
