"""Exact decimal arithmetic for monetary amounts."""

from tillbook.schemas import MONEY_TOTAL, TAX


def coalesce_zero(value: str, data_type: str = "bigint") -> str:
    return f"CAST(coalesce({value}, 0) AS {data_type})"


def total(amount: str, data_type: str = MONEY_TOTAL, where: str | None = None) -> str:
    """Sum a group's amounts, ignoring nulls and returning 0 if there are no values."""
    return coalesce_zero(
        f"sum({amount}) FILTER (WHERE {where})" if where else f"sum({amount})",
        data_type,
    )


def compute_tax(rate: str, amount: str) -> str:
    """Compute ``rate`` percent of ``amount`` without rounding. The result is null if the rate is null."""
    return f"CAST({rate} * {amount} * 0.01 AS {TAX})"


def round_to_cents(amount: str) -> str:
    """Round half up to whole cents."""
    return f"CAST(round({amount}, 2) AS {MONEY_TOTAL})"


def ratio(numerator: str, denominator: str) -> str:
    """Divide as doubles, since dividing high-precision decimals would keep only six decimal places."""
    return f"try_divide(CAST({numerator} AS double), CAST({denominator} AS double))"
