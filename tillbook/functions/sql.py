"""Helpers for using SQL expressions with the DataFrame API."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def aliased_columns(**expressions: str) -> list[Column]:
    """Build columns for ``select``, ``groupBy`` or ``agg``, each aliased to its keyword."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def column_map(**expressions: str) -> dict[str, Column]:
    """Build a name-to-column mapping for ``withColumns``."""
    return {name: expr(expression) for name, expression in expressions.items()}


def comma_join(expressions: Iterable[str]) -> str:
    return ", ".join(expressions)


def any_null(*expressions: str) -> str:
    return (
        "(" + " OR ".join(f"{expression} IS NULL" for expression in expressions) + ")"
    )


def first_matching_label(**conditions: str) -> str:
    """Build a CASE expression that returns the first keyword whose condition is true, or null."""
    return (
        "CASE "
        + " ".join(
            f"WHEN {condition} THEN '{label}'"
            for label, condition in conditions.items()
        )
        + " END"
    )


def explode_matching_labels(**conditions: str) -> str:
    """Build an ``explode`` expression that emits one row per keyword whose condition is true."""
    labels = (
        f"if({condition}, '{label}', NULL)" for label, condition in conditions.items()
    )
    return f"explode(array_compact(array({comma_join(labels)})))"
