"""Strict parsers for a document's string values. Each returns null for invalid input."""

from tillbook.schemas import MONEY, QUANTITY, UNIT_PRICE


def trim_whitespace(value: str) -> str:
    return f"btrim({value}, ' \t\r\n')"


def text(value: str) -> str:
    """Trim whitespace and convert empty strings to null."""
    return f"if({trim_whitespace(value)} = '', NULL, {trim_whitespace(value)})"


def is_digits(value: str, length: int) -> str:
    """Check whether the value consists of exactly ``length`` ASCII digits."""
    return rf"({value} RLIKE r'\A\d{{{length}}}\z')"


def strip_non_digits(value: str) -> str:
    return f"regexp_replace({value}, '[^0-9]', '')"


def parse_integer(value: str, data_type: str = "bigint") -> str:
    return _cast_if_matches(r"\d+", value, data_type)


def parse_money(value: str) -> str:
    return _cast_if_matches(_decimal_pattern(places=2), value, MONEY)


def parse_quantity(value: str) -> str:
    return _cast_if_matches(_decimal_pattern(places=4), value, QUANTITY)


def parse_unit_price(value: str) -> str:
    return _cast_if_matches(_decimal_pattern(places=10), value, UNIT_PRICE)


def parse_timestamp(value: str) -> str:
    """Parse a valid ISO 8601 timestamp with an explicit UTC offset."""
    return _cast_if_matches(
        r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)", value, "timestamp"
    )


def _decimal_pattern(places: int) -> str:
    """Build a regex for numbers with at most ``places`` decimal places, ignoring trailing zeros.

    A plain cast would accept scientific notation and round any extra digits.
    """
    return rf"[+-]?(?=\.?\d)\d*+(\.\d{{0,{places}}}+0*+)?"


def _cast_if_matches(pattern: str, value: str, data_type: str) -> str:
    return rf"if({value} RLIKE r'\A\s*+{pattern}\s*\z', try_cast({value} AS {data_type}), NULL)"
