r"""Renders canonical turns as training text with a loss mask, and parses that text back into turns.

A turn is ``<|im_start|>role\ntext<|im_end|>\n``. Content cannot inject a special token: the role is
percent-encoded, and in the text a backslash is added after every ``<`` followed by zero or more
backslashes and a ``|``. Both escapes are reversible and leave ordinary roles and texts unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tillbook.functions.sql import aliased_columns
from tillbook.llm.chat_layouts import LAYOUTS, Layout, normalise_turns

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
POSITIONS_PER_PART = 1024


def format_chats(
    records: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    trained_roles: Sequence[str] = ("assistant",),
    positions_per_part: int = POSITIONS_PER_PART,
) -> DataFrame:
    """Format records accepted by ``normalise_turns`` into ``conv_id``, ``part``, ``formatted`` and ``loss_spans``.

    Each conversation is one row unless its positions reach ``positions_per_part``, in which case it is
    split into parts so that no task has to hold all of it. A loss span gives the ``start`` and exclusive
    ``end`` of the full text of a turn in ``trained_roles``, as code point offsets within its part.

    Turns are ordered by ``position`` (nulls first), then by index within the record, role and text.
    Duplicate rows produce duplicate turns. Rows with a null ``conv_id`` form one conversation. Records
    that match no layout add no turns and are counted in ``n_unmapped``.
    """
    turns = normalise_turns(records, layouts).selectExpr(
        "conv_id",
        f"greatest(position, 0) DIV {positions_per_part} AS part",
        "position",
        "layout",
        "posexplode_outer(turns) AS (place, turn)",
    )
    header = rf"concat('{TURN_START}', url_encode(turn.role), '\n')"
    body = r"regexp_replace(turn.text, r'<(\\*+\|)', r'<\\$1')"
    suffix_length = len(TURN_END) + 1
    body_end = f"""sum(length(head) + length(body) + {suffix_length}) OVER (
        PARTITION BY conv_id, part ORDER BY position, place, head, body ROWS UNBOUNDED PRECEDING) - {suffix_length}"""
    rendered = rf"struct(end, concat(head, body, '{TURN_END}\n') AS text)"
    span = "named_struct('start', end - length(body), 'end', end)"
    return (
        turns.select(
            "*",
            col("turn.role").isin(*trained_roles).alias("is_trained"),
            *aliased_columns(head=header, body=body),
        )
        .select("*", *aliased_columns(end=body_end))
        .groupBy("conv_id", "part")
        .agg(
            *aliased_columns(
                formatted=f"array_join(sort_array(collect_list({rendered})).text, '')",
                loss_spans=f"sort_array(collect_list({span}) FILTER (WHERE is_trained))",
                n_unmapped="count_if(layout IS NULL)",
            )
        )
    )


def parse_formatted_chats(chats: DataFrame) -> DataFrame:
    """Add ``turns``, parsed from the formatted text, and ``loss_text``, the unescaped text within its loss spans."""
    raw_turns = rf"regexp_extract_all(formatted, r'(?s)\Q{TURN_START}\E(.*?)\Q{TURN_END}\E\n', 1)"
    role = r"url_decode(substring_index(piece, '\n', 1))"
    text = _unescape(r"substring(piece, instr(piece, '\n') + 1)")
    span_text = _unescape(
        "substring(formatted, int(span.start + 1), int(span.end - span.start))"
    )
    return chats.withColumns(
        {
            "turns": expr(
                f"transform({raw_turns}, piece -> named_struct('role', {role}, 'text', {text}))"
            ),
            "loss_text": expr(
                f"array_join(transform(loss_spans, span -> {span_text}), '')"
            ),
        }
    )


def compute_conversation_digests(chats: DataFrame) -> DataFrame:
    """Compute per-conversation control totals from formatted chats, for reconciliation against the source.

    SHA-256 cannot be computed per part, so unlike formatting this collects each conversation into one row.
    """
    serialised_turns = r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '')"
    return (
        parse_formatted_chats(chats)
        .groupBy("conv_id")
        .agg(
            *aliased_columns(
                n_turns="sum(size(turns))",
                formatted_chars="sum(length(formatted))",
                parts=f"sort_array(collect_list(struct(part, {serialised_turns} AS spelled, loss_text)))",
            )
        )
        .select(
            "conv_id",
            "n_turns",
            *aliased_columns(
                turns_sha256="sha2(array_join(parts.spelled, ''), 256)",
                loss_chars="bigint(length(array_join(parts.loss_text, '')))",
                loss_sha256="sha2(array_join(parts.loss_text, ''), 256)",
            ),
            "formatted_chars",
        )
    )


def _unescape(text: str) -> str:
    return rf"regexp_replace({text}, r'<\\(\\*+\|)', '<$1')"
