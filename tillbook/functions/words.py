"""Tokenize product descriptions, normalising case, whitespace and accents."""

from string import ascii_lowercase, ascii_uppercase

# Portuguese accented uppercase letters and their ASCII equivalents.
_ACCENTED = "ÁÀÂÃÉÊÍÓÔÕÚÜÇ"
_UNACCENTED = "AAAAEEIOOOUUC"


def tokenize(description: str) -> str:
    """Split a description into uppercase alphanumeric tokens, preserving their order.

    Unicode uppercasing is slow, so it is only applied to text with characters not used in Portuguese.
    """
    source_chars = ascii_lowercase + _ACCENTED + _ACCENTED.lower()
    target_chars = ascii_uppercase + _UNACCENTED + _UNACCENTED
    upper_if_needed = f"if({description} RLIKE '[^ -~{source_chars}]', upper({description}), {description})"
    return f"regexp_extract_all(translate({upper_if_needed}, '{source_chars}', '{target_chars}'), '[A-Z0-9]+', 0)"


def word_set(description: str) -> str:
    """Return the distinct tokens, sorted so that equal sets compare equal as arrays."""
    return f"sort_array(array_distinct({tokenize(description)}))"
