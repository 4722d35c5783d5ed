"""Expressions for sale ids and fiscal access keys."""

ACCESS_KEY_LENGTH = 44


def last_digits(number: str, width: int) -> str:
    """Zero-pad a number and keep its last ``width`` digits, unlike ``lpad``, which keeps the first."""
    return f"substring(concat('{'0' * width}', CAST({number} AS string)), -{width})"


def format_document_number(number: str) -> str:
    """Format a receipt number for the header's ``documento`` column."""
    return last_digits(number, 6)


def sale_id(tenant: str, company: str, series: str, number: str) -> str:
    """Concatenate a header's natural key into an id that lines and payments can derive without a lookup."""
    return f"concat_ws(':', {tenant}, string({company}), {format_document_number(number)}, {series}, string({number}))"


def extract_access_key(document_id: str) -> str:
    """Extract the access key from a document's Id attribute, skipping the three-character prefix."""
    return f"substring({document_id}, 4, {ACCESS_KEY_LENGTH})"


def has_valid_check_digit(key: str) -> str:
    """Check whether a 44-digit key ends in a valid modulo-11 check digit.

    Weights cycle from 2 to 9 starting at the right, and a check value of 10 or 11 maps to 0.
    """

    def digit_at(position: int) -> str:
        return f"(ascii(substring({key}, {position}, 1)) - ascii('0'))"

    reversed_positions = enumerate(range(ACCESS_KEY_LENGTH - 1, 0, -1))
    weighted_sum = " + ".join(
        f"{digit_at(position)} * {2 + index % 8}"
        for index, position in reversed_positions
    )
    return f"({digit_at(ACCESS_KEY_LENGTH)} = pmod(-({weighted_sum}), 11) % 10)"


def extract_key_issuer(key: str) -> str:
    return f"substring({key}, 7, 14)"


def extract_key_series(key: str) -> str:
    return f"substring({key}, 23, 3)"


def extract_key_number(key: str) -> str:
    return f"try_cast(substring({key}, 26, 9) AS bigint)"
