"""Jobs that analyse the product catalogue and selling prices."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.catalogue import matching, prices, quality
from tillbook.plans.inputs import JobInputs
from tillbook.schemas import PRODUCTS


def unknown_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unknown product codes whose lines the load drops, with the revenue affected."""
    inputs = JobInputs(spark, data_dir)
    return quality.find_unknown_codes(inputs.documents("items"), inputs.read(PRODUCTS))


def catalogue_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the catalogue's data quality issues, weighted by each product's sales."""
    inputs = JobInputs(spark, data_dir)
    return quality.find_product_defects(inputs.catalogue(), inputs.live_lines())


def ncm_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products whose goods class (NCM) differs from the other tenants' for the same barcode."""
    return quality.find_goods_class_conflicts(JobInputs(spark, data_dir).catalogue())


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each company's shelf-price periods from its sales."""
    return prices.compute_price_periods(JobInputs(spark, data_dir).live_lines())


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lines whose price is an outlier and was probably mistyped."""
    return prices.find_price_outliers(JobInputs(spark, data_dir).live_lines())


def product_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve all tenants' products into the entities of one master catalogue."""
    return matching.resolve_product_entities(JobInputs(spark, data_dir).read(PRODUCTS))


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate products within each tenant."""
    return matching.find_near_duplicates(JobInputs(spark, data_dir).read(PRODUCTS))


def unknown_code_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a matching product for each unknown till code."""
    inputs = JobInputs(spark, data_dir)
    return matching.match_unknown_codes(
        inputs.documents("items", item_details=True), inputs.read(PRODUCTS)
    )
