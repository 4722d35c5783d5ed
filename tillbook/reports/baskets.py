"""Market basket analysis per tenant: association rules and frequent itemsets."""

from fractions import Fraction

from pyspark.sql import DataFrame

from tillbook.functions.sql import aliased_columns
from tillbook.operators.baskets import (
    build_baskets,
    count_codes,
    find_frequent_itemsets,
    count_pairs,
)
from tillbook.storage.scratch import stage

MIN_BASKETS = 5
MIN_BUNDLE_SHARE = Fraction(5, 1000)


def mine_association_rules(
    live_lines: DataFrame, min_baskets: int = MIN_BASKETS
) -> DataFrame:
    """Return the ordered product pairs that co-occur in at least ``min_baskets`` baskets, with confidence and lift."""
    baskets = stage(build_baskets(live_lines))
    code_counts = count_codes(baskets)
    rule_metrics = aliased_columns(
        confidence="n_baskets / n_code",
        lift="n_baskets / n_code / (n_partner / n_tenant)",
    )
    return (
        count_pairs(baskets, min_baskets)
        .join(code_counts.toDF("tenant", "code", "n_code"), ["tenant", "code"])
        .join(code_counts.toDF("tenant", "partner", "n_partner"), ["tenant", "partner"])
        .join(
            baskets.groupBy("tenant").agg(*aliased_columns(n_tenant="count(*)")),
            "tenant",
        )
        .select(
            "tenant",
            *aliased_columns(antecedent="code", consequent="partner"),
            "n_baskets",
            *rule_metrics
        )
    )


def find_frequent_bundles(
    live_lines: DataFrame,
    min_baskets: int = MIN_BASKETS,
    min_support: Fraction = MIN_BUNDLE_SHARE,
) -> DataFrame:
    """Return each tenant's frequent itemsets of two or more products, with no upper limit on size."""
    bundles = find_frequent_itemsets(
        build_baskets(live_lines), min_baskets, min_support
    ).filter("array_size(codes) > 1")
    return bundles.selectExpr(
        "tenant",
        "concat_ws('|', codes) AS codes",
        "array_size(codes) AS n_codes",
        "n_baskets",
    )
