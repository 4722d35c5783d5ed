"""Estimate the price elasticity of demand."""

from pyspark.sql import DataFrame

from tillbook.functions.sql import aliased_columns

# Minimum number of lines and minimum max-to-min price ratio required to fit a product.
MIN_LINES = 10
MIN_PRICE_SPREAD = 1.05
ROUNDING_TOLERANCE = 1e-9


def fit_price_elasticities(active_lines: DataFrame) -> DataFrame:
    """Fit a least-squares regression of log quantity on log price per product. The slope is the elasticity.

    The regression is an aggregate of running moments, so all products are fitted in one pass.
    """
    regression_aggs = aliased_columns(
        n_lines="count(*)",
        has_spread=f"max(venda) >= min(venda) * {MIN_PRICE_SPREAD}",
        elasticity="regr_slope(ln(qtd), ln(venda))",
        intercept="regr_intercept(ln(qtd), ln(venda))",
    )
    coefficient_exprs = (
        f"if(abs({name}) < {ROUNDING_TOLERANCE}, 0D, {name}) AS {name}"
        for name in ("elasticity", "intercept")
    )
    return (
        active_lines.filter("qtd > 0 AND venda > 0")
        .groupBy("tenant", "codproduto")
        .agg(*regression_aggs)
        .filter(f"n_lines >= {MIN_LINES} AND has_spread")
        .selectExpr("tenant", "codproduto", "n_lines", *coefficient_exprs)
    )
