"""Result assertions and basic relational helpers for the brute-force reference implementations."""

from collections import Counter, defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_same_rows(
    actual_df: DataFrame, expected: Iterable[dict], allow_empty: bool = False
) -> None:
    """Assert that rows match on the DataFrame's columns, ignoring order. Doubles are compared to nine significant digits."""

    def normalise_row(row: dict) -> tuple:
        values = (row[column] for column in columns)
        return tuple(
            f"{value:.9g}" if isinstance(value, float) else value for value in values
        )

    columns = actual_df.columns
    actual_counts = Counter(map(normalise_row, collect_rows(actual_df)))
    expected_counts = Counter(map(normalise_row, expected))
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not unexpected and not missing, (
        f"{columns}\n{len(unexpected)} surplus: {sorted(unexpected, key=str)[:3]}\n"
        f"{len(missing)} missing: {sorted(missing, key=str)[:3]}"
    )
    assert allow_empty or expected_counts, "Two empty results prove nothing"


def group_rows(rows: Iterable[dict], *key_columns: str) -> dict:
    """Group rows by the key columns, preserving order. Keys are scalars for one column and tuples for several."""
    groups = defaultdict(list)
    for row in rows:
        groups[
            (
                row[key_columns[0]]
                if len(key_columns) == 1
                else tuple(row[column] for column in key_columns)
            )
        ].append(row)
    return groups


def non_null_values(rows: Iterable[dict], column: str) -> list:
    """Return the non-null values of a column."""
    return [row[column] for row in rows if row[column] is not None]


def live_lines(tables) -> list[dict]:
    active_sales = {
        header["id"]: header for header in tables.venda if not header["cancelado"]
    }
    return [
        line
        | {
            "tenant": active_sales[line["idvenda"]]["tenant"],
            "idempresa": active_sales[line["idvenda"]]["idempresa"],
        }
        for line in tables.vendamov
        if not line["cancelado"] and line["idvenda"] in active_sales
    ]
