"""Price history and outliers derived from active sale lines. The ``venda`` column is the unit price."""

from pyspark.sql import DataFrame

from tillbook.functions.sql import comma_join, aliased_columns
from tillbook.operators.directory import COMPANY_KEY

OUTLIER_FACTOR = 3
MIN_LINES_FOR_MEDIAN = 5


def compute_price_periods(active_lines: DataFrame) -> DataFrame:
    """Group consecutive sale dates with the same most frequent price into periods, per company and product.

    Lines are first aggregated by date, so each window partition holds at most one row per day.
    """
    group_keys = [*COMPANY_KEY, "codproduto"]
    date_window = f"OVER (PARTITION BY {comma_join(group_keys)} ORDER BY data)"
    period_aggregations = aliased_columns(
        valid_from="min(data)",
        last_sold="max(data)",
        price="min(price)",
        previous_price="min_by(price_before, data)",
        n_lines="sum(n_lines)",
    )
    return (
        active_lines.groupBy(*group_keys, "data", "venda")
        .count()
        .groupBy(*group_keys, "data")
        .agg(
            *aliased_columns(
                price="max(struct(count, venda)).venda", n_lines="sum(count)"
            )
        )
        .selectExpr("*", f"lag(price) {date_window} AS price_before")
        .selectExpr(
            "*",
            f"count_if(price IS DISTINCT FROM price_before) {date_window} AS period",
        )
        .groupBy(*group_keys, "period")
        .agg(*period_aggregations)
        .drop("period")
    )


def find_price_outliers(active_lines: DataFrame) -> DataFrame:
    """Return lines priced above three times, or below a third of, their product's median price.

    The exact lower median is computed from cumulative line counts per price, so each window
    partition holds only one row per distinct price.
    """
    priced_lines = active_lines.filter("venda > 0").selectExpr(
        "idvenda", "item", "tenant", "codproduto", "venda AS price"
    )
    product_partition = "PARTITION BY tenant, codproduto"
    outlier_prices = (
        priced_lines.groupBy("tenant", "codproduto", "price")
        .count()
        .selectExpr(
            "*", f"sum(count) OVER ({product_partition} ORDER BY price) AS up_to"
        )
        .selectExpr("*", f"sum(count) OVER ({product_partition}) AS n_lines")
        .selectExpr(
            "*",
            f"min(if(2 * up_to >= n_lines, price, NULL)) OVER ({product_partition}) AS median_price",
        )
        .filter(f"n_lines >= {MIN_LINES_FOR_MEDIAN}")
        .filter(
            f"price > {OUTLIER_FACTOR} * median_price OR {OUTLIER_FACTOR} * price < median_price"
        )
    )
    return priced_lines.join(outlier_prices, ["tenant", "codproduto", "price"]).select(
        *priced_lines.columns, "median_price", "n_lines"
    )
