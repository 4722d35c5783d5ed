"""Decode base64 payloads and parse their XML in the JVM, without failing the job on malformed input."""

import re

from pyspark.sql import DataFrame

from tillbook.functions.sql import column_map, first_matching_label, comma_join

_END_MARKER = "end_of_root"
_LAST_TAG = "substring_index(xml, '<', -1)"
_EPILOGUE = (
    r"(?s)(?:(?:<!--(?:(?!--).)*+-->|<\?(?!(?i:xml)\s)(?:(?!\?>).)++\?>)\s*+)++\z"
)
_EMPTY_LAST_ELEMENT = r"<([^\s<>/]++)([^<]*)/>\s*\z"


def decode_base64_expr(payload_col: str) -> str:
    """Return SQL that decodes base64 to bytes, or null if invalid. Whitespace is ignored and padding is optional."""
    return f"try_to_binary({payload_col}, 'base64')"


def contains_element_name_expr(payload_col: str, element_name: str) -> str:
    """Return a SQL predicate that searches a payload for an element name, as a cheap filter before parsing."""
    return f"contains({decode_base64_expr(payload_col)}, binary('<{element_name}'))"


def decode_payloads(df: DataFrame, payload_col: str) -> DataFrame:
    """Add the payload's ``raw`` bytes, and its text as ``xml`` without a byte-order mark.

    The text is UTF-8 if that is valid and ISO-8859-1 if not. Tills declare either at random.
    """
    without_bom = "if(substring(raw, 1, 3) = X'EFBBBF', substring(raw, 4), raw)"
    return df.selectExpr("*", f"{decode_base64_expr(payload_col)} AS raw").selectExpr(
        "*",
        f"coalesce(try_validate_utf8(string({without_bom})), decode({without_bom}, 'ISO-8859-1')) AS xml",
    )


def parse_payloads(df: DataFrame, payload_col: str, *fields: str) -> DataFrame:
    """Parse each payload once, reading only the declared ``fields`` (DDL) of its root element.

    Adds ``fault`` (``bad_payload``, ``bad_xml`` or null), ``root_name`` and the struct ``tree``.

    Spark's parser stops at the end of the first root element and ignores trailing content. To detect
    this, a marker element is inserted before the last closing tag: the text is a single well-formed
    document only if the marker is parsed as a child of the root. The marker contains the text's own
    digest, so a payload cannot forge it.
    """
    schema_ddl = comma_join(
        [*fields, f"{_END_MARKER}: string", "_corrupt_record: string"]
    )
    decoded_df = decode_payloads(df, payload_col).withColumns(
        column_map(xml=_normalise_xml_ending())
    )
    if fields and df.sparkSession.conf.get("spark.sql.caseSensitive").lower() != "true":
        decoded_df = decoded_df.withColumns(
            column_map(xml=_mask_case_variants(comma_join(fields)))
        )
    parse_result = rf"""struct(
        xml IS NULL AS is_undecodable,
        digest,
        regexp_extract({_LAST_TAG}, r'\A/([^\s>]+)\s*>\s*\z', 1) AS closes,
        from_xml({_insert_end_marker()}, 'struct<{schema_ddl}>', map('ignoreSurroundingSpaces', 'false')) AS tree
    )"""
    is_well_formed = f"(closes != '' AND tree.{_END_MARKER} <=> digest AND tree._corrupt_record IS NULL)"
    hashed_df = decoded_df.selectExpr("*", "sha2(xml, 256) AS digest")
    # The generator blocks predicate pushdown, so downstream filters do not parse the XML again.
    return hashed_df.selectExpr(
        *df.columns, f"inline(array({parse_result}))"
    ).selectExpr(
        *df.columns,
        f"{first_matching_label(bad_payload='is_undecodable', bad_xml=f'NOT {is_well_formed}')} AS fault",
        f"if({is_well_formed}, closes, NULL) AS root_name",
        "tree",
    )


def _normalise_xml_ending() -> str:
    """Return SQL that strips trailing comments and processing instructions, and expands a self-closing root."""
    without_epilogue = f"regexp_replace(xml, r'{_EPILOGUE}', '')"
    normalised = (
        f"regexp_replace({without_epilogue}, r'{_EMPTY_LAST_ELEMENT}', '<$1$2></$1>')"
    )
    return rf"if({_LAST_TAG} RLIKE r'[-?/]>\s*\z', {normalised}, xml)"


def _insert_end_marker() -> str:
    """Return SQL that inserts the marker before the last tag. Slicing by bytes avoids a character scan."""
    prefix = f"substring(binary(xml), 1, octet_length(xml) - octet_length({_LAST_TAG}))"
    return f"concat(string({prefix}), '{_END_MARKER}>', digest, '</{_END_MARKER}><', {_LAST_TAG})"


def _mask_case_variants(schema_ddl: str) -> str:
    """Return SQL that masks XML names differing from a schema field only by case (``foo`` becomes ``foofoo``).

    XML names are case-sensitive, but Spark matches them to the schema using the session's
    case sensitivity setting.
    """
    field_names = dict.fromkeys(re.findall(r"(\w+):", schema_ddl))
    elements = "|".join(name for name in field_names if not name.startswith("_"))
    attributes = (
        "|".join(name[1:] for name in field_names if name.startswith("_")) or "(?!)"
    )
    element_pattern = rf"(?!(?:{elements})[\s/>])((?i:{elements}))(?=[\s/>])"
    attribute_pattern = rf"(?!{attributes})((?i:{attributes}))"
    precheck_pattern = (
        rf"[<=](?:(?<=<)(?!/){element_pattern}|(?<=\s=)|(?<=\s{attribute_pattern}=))"
    )
    variant_pattern = rf"(?s)(<!\[CDATA\[.*?]]>)|(</?){element_pattern}|(?<=\s){attribute_pattern}(?=\s*=[^<]*>)"
    return f"if(xml RLIKE r'{precheck_pattern}', regexp_replace(xml, r'{variant_pattern}', '$1$2$3$3$4$4'), xml)"
