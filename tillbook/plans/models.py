"""Jobs that train models on the ledger and the catalogue."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillbook.models import (
    cross_sell,
    elasticity,
    forecast,
    goods_class,
    segments,
    till_anomalies,
)
from tillbook.operators.baskets import build_baskets
from tillbook.plans.inputs import JobInputs
from tillbook.storage.scratch import new_scratch_path, write_table

# By default, models are trained on the sales before this date and evaluated on the rest.
HOLD_OUT_FROM = date(2024, 2, 19)


def ncm_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a goods class (NCM) for the products that lack one."""
    return goods_class.suggest_with_hold_out(JobInputs(spark, data_dir).catalogue())


def revenue_forecast(
    spark: SparkSession, data_dir: str, first_day: date = HOLD_OUT_FROM
) -> DataFrame:
    """Forecast each company's revenue for the week starting on ``first_day``."""
    return forecast.forecast_week(JobInputs(spark, data_dir).live_lines(), first_day)


def basket_segments(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Assign each sale to a basket segment, and write the segment profiles to ``target``."""
    segmentation = segments.segment_baskets(JobInputs(spark, data_dir).live_lines())
    write_table(
        segmentation.profiles, target or new_scratch_path(spark, "segment-profiles")
    )
    return segmentation.sales


def cross_sell_model(
    spark: SparkSession, data_dir: str, before: date = HOLD_OUT_FROM
) -> DataFrame:
    """Recommend cross-sell products for each product, training on the baskets dated earlier than ``before``."""
    training_baskets = build_baskets(JobInputs(spark, data_dir).live_lines()).filter(
        col("last_date") < lit(before)
    )
    return cross_sell.recommend_products(training_baskets)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price elasticity of demand."""
    return elasticity.fit_price_elasticities(JobInputs(spark, data_dir).live_lines())


def till_fraud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily anomaly scores per till from voids, discounts, cancellations, cash and contingency."""
    return till_anomalies.score_till_days(JobInputs(spark, data_dir).ledger())
