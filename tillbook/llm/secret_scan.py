"""Finds credentials in texts, including those that only show as parts, in built-in expressions only.

Some patterns are findings on their own. Others are weak: a user name, a short password or a host
is harmless alone. A weak candidate is reported only if a complementary part lies near it in the
same scope, which is a paragraph or a ``[section]``. A secret is complemented by an identifier or an
endpoint, and these by a secret.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    length,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    when,
    zip_with,
)

from tillbook.functions.sql import comma_join, aliased_columns
from tillbook.llm.corpus import DOCUMENT_KEY, select_keyed_texts, settle

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"
BOUNDARY = "boundary"


class Detector(NamedTuple):
    """The leftmost non-overlapping matches of ``pattern``, less those in which ``condition`` is not found."""

    name: str
    role: str
    is_strong: bool
    pattern: str
    condition: str = ""


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_CHAR = "[A-Za-z0-9+/_.=-]"
_UNQUOTED_CHAR = r"""[^\s"',;<>]"""

DETECTORS = (
    Detector(
        "assign",
        SECRET,
        True,
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}{_VALUE_CHAR}+",
        rf"^[A-Za-z_]+{_ASSIGNMENT_PATTERN}{_VALUE_CHAR}{{12}}",
    ),
    Detector("access", IDENTIFIER, True, "AKIA[A-Z0-9]{14,}"),
    Detector("hex", SECRET, True, "[0-9a-f]{16,}"),
    Detector(
        "password",
        SECRET,
        False,
        rf"(?i)(?<![a-z])(?:pass(?:word|wd|phrase)?|pwd|secret){_ASSIGNMENT_PATTERN}{_UNQUOTED_CHAR}{{4,}}",
    ),
    Detector(
        "opaque",
        SECRET,
        False,
        "(?<![A-Za-z0-9+/_.:-])[A-Za-z0-9+/_-]{24,}+={0,2}",
        "^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
    ),
    Detector("userinfo", SECRET, False, r"(?<=://)[^\s/:@]++:[^\s/@]++(?=@)"),
    Detector(
        "account",
        IDENTIFIER,
        False,
        rf"(?i)(?<![a-z])(?:user(?:_?name)?|login|uid|(?:client|account|key)_?id){_ASSIGNMENT_PATTERN}{_UNQUOTED_CHAR}{{2,}}",
    ),
    Detector(
        "endpoint",
        ENDPOINT,
        False,
        rf"(?i)(?<![a-z0-9])(?:(?:[a-z][a-z0-9+]{{1,15}}://|(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}){_UNQUOTED_CHAR}+"
        r"|\d{1,3}(?:\.\d{1,3}){3}:\d{2,5})",
    ),
    Detector("boundary", BOUNDARY, False, r"\n[\x20\t\r]*+(?=\n|\[[\w\x20.-]++\])"),
)


def find_secrets(documents: DataFrame, reach: int = 200) -> DataFrame:
    """``doc_id`` and ``spans`` for every row: ``start``, ``kind``, exclusive ``end`` and ``is_strong``.

    A span covers a whole match and counts code points. Spans go by start, then by the order of
    ``KINDS``. Parts are near each other with at most ``reach`` characters between them. Texts of
    any length are scanned whole; null and empty ones have no spans. Repeated rows get equal
    results, a null id is like any other, and other columns are ignored.
    """
    scanned = settle(_scan_documents(documents))
    parts = settle(_locate_candidates(scanned))
    reported = parts.filter("is_strong").unionByName(
        _filter_corroborated_candidates(parts, reach)
    )
    span = "named_struct('start', span.start, 'kind', span.kind, 'end', span.end, 'is_strong', span.is_strong)"
    ordered = "sort_array(collect_list(struct(start, rank, kind, end, is_strong)))"
    found = reported.groupBy("document").agg(
        *aliased_columns(spans=f"transform({ordered}, span -> {span})")
    )
    joined = scanned.select("document").join(found, "document", "left")
    return joined.selectExpr("document.doc_id", "coalesce(spans, array()) AS spans")


def _scan_documents(documents: DataFrame) -> DataFrame:
    """Each row's matches by kind. Weak identifiers, endpoints and scopes only matter beside a secret."""
    secrets = [kind for kind in DETECTORS if kind.role == SECRET]
    texts = select_keyed_texts(documents).withColumns(
        {kind.name: _extract_matches(kind) for kind in secrets}
    )
    has_secret = sum(size(kind.name) for kind in secrets) > 0
    others = {
        it.name: when(has_secret | lit(it.is_strong), _extract_matches(it))
        for it in DETECTORS
        if it.role != SECRET
    }
    texts = texts.withColumns(others)
    return texts.select(
        struct(*DOCUMENT_KEY).alias("document"),
        array(*map(_extract_matches_with_offsets, DETECTORS)).alias("matches"),
    )


def _extract_matches(kind: Detector) -> Column:
    return regexp_extract_all("text", lit(kind.pattern), 0)


def _extract_matches_with_offsets(kind: Detector) -> Column:
    """Regular expressions give no positions, so these are summed up from the matches and the gaps before them."""

    def measure(match: Column, gap: Column) -> Column:
        return struct(
            length(gap).alias("gap"),
            length(match).alias("length"),
            match.rlike(kind.condition).alias("holds"),
        )

    gaps = F.slice(split("text", kind.pattern), 1, size(kind.name))
    return when(size(kind.name) > 0, zip_with(kind.name, gaps, measure))


def _locate_candidates(scanned: DataFrame) -> DataFrame:
    """A row per candidate with its place, kind and scope. A weak match adds nothing inside a strong one."""

    def of_kind(values: Iterable) -> str:
        return f"array({comma_join(map(repr, values))})[rank]"

    names, roles, strengths, *_ = zip(*DETECTORS)
    so_far = "OVER (PARTITION BY document ORDER BY start, rank)"
    return (
        scanned.selectExpr("document", "posexplode(matches) AS (rank, of_kind)")
        .selectExpr("document", "rank", "posexplode(of_kind) AS (ordinal, match)")
        .distinct()
        .select(
            "*",
            *aliased_columns(
                end="sum(match.gap + match.length) OVER (PARTITION BY document, rank ORDER BY ordinal)"
            ),
        )
        .filter("match.holds")
        .select("document", "rank", "end", *aliased_columns(start="end - match.length"))
        .select(
            "*",
            *aliased_columns(
                kind=of_kind(names), role=of_kind(roles), is_strong=of_kind(strengths)
            ),
        )
        .select("*", *aliased_columns(scope=f"count_if(role = '{BOUNDARY}') {so_far}"))
        .select(
            "*", *aliased_columns(covered_to=f"max(if(is_strong, end, 0)) {so_far}")
        )
        .filter(f"is_strong OR role != '{BOUNDARY}' AND end > covered_to")
        .drop("covered_to")
    )


def _filter_corroborated_candidates(parts: DataFrame, reach: int) -> DataFrame:
    """The weak candidates with a complementary part in reach: an interval join, as an equi-join on bins.

    The parts that touch a bin are first reduced to their hull. That is exact, since a bin is too
    short for two of its parts to lie on either side of a candidate's surroundings.
    """
    width = reach + 1
    sides = parts.select(
        "*",
        *aliased_columns(bin=f"explode(sequence(start DIV {width}, end DIV {width}))"),
    )
    hulls = sides.groupBy(
        "document", "scope", "bin", *aliased_columns(is_secret=f"role = '{SECRET}'")
    ).agg(*aliased_columns(hull_start="min(start)", hull_end="max(end)"))
    around = f"explode(sequence(greatest(start - {reach}, 0) DIV {width}, (end + {reach}) DIV {width}))"
    return (
        parts.filter("NOT is_strong")
        .select("*", *aliased_columns(is_secret=f"role != '{SECRET}'", bin=around))
        .join(hulls, ["document", "scope", "bin", "is_secret"])
        .filter(f"hull_start <= end + {reach} AND hull_end >= start - {reach}")
        .select(parts.columns)
        .distinct()
    )
