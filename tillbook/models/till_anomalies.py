"""Compute daily anomaly scores per till for loss prevention."""

from pyspark.sql import DataFrame

from tillbook.functions.sql import comma_join, aliased_columns
from tillbook.functions.times import to_local_date
from tillbook.operators.directory import COMPANY_KEY
from tillbook.operators.rows import CASH, CONTINGENCY_STATUS
from tillbook.operators.unions import union_with_labels
from tillbook.schemas import Ledger

SIGNALS = ("voided", "discounted", "line_cancelled", "paid_in_cash", "in_contingency")

# A normal till exceeds this score on about one day in a thousand.
ALERT_THRESHOLD = 8


def score_till_days(ledger: Ledger) -> DataFrame:
    """Count the receipts with each signal and compute an anomaly score per till and business date.

    A signal's score is the one-sided binomial log-likelihood ratio of the day's rate against the rate on all
    the company's other till days, so only higher rates score. Two voids in three receipts therefore score
    lower than twenty in thirty. ``score`` is the sum over all signals and ``main_signal`` is the top contributor.
    """
    signal_dfs = {
        "line_cancelled": ledger.lines.filter("cancelado"),
        "paid_in_cash": ledger.payments.filter(f"idfinalizadora = {CASH}"),
        "in_contingency": ledger.archive.filter(f"status = '{CONTINGENCY_STATUS}'"),
    }
    flags = (
        union_with_labels(
            "signal",
            {
                signal: df.selectExpr("idvenda AS id")
                for signal, df in signal_dfs.items()
            },
        )
        .groupBy("id")
        .agg(
            *aliased_columns(
                **{signal: f"bool_or(signal = '{signal}')" for signal in signal_dfs}
            )
        )
    )
    count_exprs = {"n_receipts": "count(*)"} | {
        f"n_{signal}": f"count_if({signal})" for signal in SIGNALS
    }
    daily_counts = (
        ledger.headers.filter("data IS NOT NULL")
        .selectExpr("*", "cancelado AS voided", "desconto > 0 AS discounted")
        .join(flags, "id", "left")
        .groupBy(
            *COMPANY_KEY, "caixa", *aliased_columns(sale_date=to_local_date("data"))
        )
        .agg(*aliased_columns(**count_exprs))
    )
    baseline_exprs = (
        f"sum({name}) OVER (PARTITION BY tenant, idempresa) - {name} AS other_{name}"
        for name in count_exprs
    )
    top_signal_expr = f"greatest({comma_join(f'struct({signal} AS surprise, {signal!r} AS signal)' for signal in SIGNALS)})"
    return (
        daily_counts.selectExpr("*", *baseline_exprs)
        .selectExpr(
            "*",
            *(
                f"{_log_likelihood_ratio_expr(signal)} AS {signal}"
                for signal in SIGNALS
            ),
        )
        .selectExpr("*", f"round({' + '.join(SIGNALS)}, 6) AS score")
        .selectExpr(
            *daily_counts.columns,
            "score",
            f"if(score > 0, {top_signal_expr}.signal, NULL) AS main_signal",
            f"score >= {ALERT_THRESHOLD} AS alert",
        )
    )


def _log_likelihood_ratio_expr(signal: str) -> str:
    """Build a signal's score expression, adding 0.5 to the baseline count so a first occurrence has a finite score."""
    hits = f"n_{signal}"
    misses = f"(n_receipts - n_{signal})"
    expected = f"(n_receipts * (other_n_{signal} + 0.5D) / (other_n_receipts + 1))"
    log_ratio = f"{hits} * ln({hits} / {expected}) + coalesce({misses} * ln({misses} / (n_receipts - {expected})), 0)"
    return f"if(other_n_receipts > 0 AND {hits} > {expected}, {log_ratio}, 0D)"
