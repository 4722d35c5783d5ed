"""Cross-sell recommendations based on product co-occurrence in each tenant's baskets."""

from pyspark.sql import DataFrame

from tillbook.functions.sql import aliased_columns
from tillbook.operators.baskets import count_codes, count_pairs
from tillbook.operators.unions import union_all
from tillbook.storage.scratch import stage

N_SLOTS = 5
# A single co-occurrence is treated as noise.
MIN_SHARED_BASKETS = 2
# Weight of the tenant-wide popularity prior, as a pseudo-count of baskets.
PRIOR_BASKETS = 10


def recommend_products(baskets: DataFrame, n_slots: int = N_SLOTS) -> DataFrame:
    """For each product, rank the top ``n_slots`` products most likely to be bought with it.

    The likelihood is the fraction of the product's baskets that contain the candidate, smoothed towards
    the candidate's overall popularity. Products with little history therefore fall back to the best sellers.
    """
    baskets = stage(baskets)
    tenant_totals = baskets.groupBy("tenant").agg(*aliased_columns(n_tenant="count(*)"))
    code_counts = count_codes(baskets).join(tenant_totals, "tenant")
    popularity = stage(
        code_counts.selectExpr("tenant", "code", "n_baskets / n_tenant AS popularity")
    )
    best_sellers = (
        popularity.selectExpr(
            "*",
            "row_number() OVER (PARTITION BY tenant ORDER BY popularity DESC, code) AS place",
        )
        .filter(f"place <= {n_slots + 1:d}")
        .groupBy("tenant")
        .agg(*aliased_columns(best_sellers="collect_list(code)"))
    )
    fallbacks = popularity.join(best_sellers, "tenant").selectExpr(
        "tenant",
        "code",
        "explode(array_remove(best_sellers, code)) AS partner",
        "0L AS n_baskets",
    )
    ranking_window = f"PARTITION BY tenant, code ORDER BY n_shared + {PRIOR_BASKETS} * popularity DESC, partner"
    return (
        union_all([count_pairs(baskets, MIN_SHARED_BASKETS), fallbacks])
        .groupBy("tenant", "code", "partner")
        .agg(*aliased_columns(n_shared="max(n_baskets)"))
        .join(popularity.withColumnRenamed("code", "partner"), ["tenant", "partner"])
        .select(
            "tenant",
            *aliased_columns(
                codproduto="code",
                slot=f"row_number() OVER ({ranking_window})",
                suggested="partner",
            ),
        )
        .filter(f"slot <= {n_slots:d}")
    )
