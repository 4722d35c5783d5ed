"""Normalises records in various prompt, instruction and message layouts into canonical turns.

A record's nested field paths, such as ``messages[].role``, are hashed into a fingerprint, which
selects a declared mapping. Paths that no mapping references are excluded from the hash, so extra
metadata fields are ignored. To support another layout, declare a ``Layout``; no new logic is needed.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, VariantType

from tillbook.functions.sql import comma_join, aliased_columns


@dataclass(frozen=True)
class TurnSpec:
    """Field mapping for one turn, or for one turn per element if ``role_at`` traverses an array.

    The role is either fixed, or read from ``role_at`` and mapped through ``aliases``. The values at
    the ``text`` paths are joined with a blank line.
    """

    text: tuple[str, ...]
    role: str | None = None
    role_at: str | None = None
    aliases: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Layout:
    """A record schema identified by the field paths of its turns, with or without the ``optional`` paths."""

    name: str
    turns: tuple[TurnSpec, ...]
    optional: tuple[str, ...] = ()

    def path_sets(self) -> list[list[str]]:
        turn_paths = {
            path for turn in self.turns for path in (turn.role_at, *turn.text) if path
        }
        subsets = (
            subset
            for size in range(len(self.optional) + 1)
            for subset in combinations(self.optional, size)
        )
        return [
            sorted(
                _with_parent_paths(turn_paths.difference(self.optional).union(subset))
            )
            for subset in subsets
        ]


_SYSTEM_TURN = TurnSpec(("system",), "system")


def _make_prompt_response_layout(
    name: str, prompt_paths: tuple[str, ...], response_path: str, *optional: str
) -> Layout:
    return Layout(
        name,
        (
            _SYSTEM_TURN,
            TurnSpec(prompt_paths, "user"),
            TurnSpec((response_path,), "assistant"),
        ),
        ("system", "text", *optional),
    )


LAYOUTS = (
    Layout("single_message", (TurnSpec(("text",), role_at="role"),)),
    Layout(
        "messages",
        (_SYSTEM_TURN, TurnSpec(("messages[].content",), role_at="messages[].role")),
        ("system", "prompt"),
    ),
    Layout(
        "message_parts",
        (
            _SYSTEM_TURN,
            TurnSpec(("messages[].content[].text",), role_at="messages[].role"),
        ),
        ("system",),
    ),
    Layout(
        "speakers",
        (
            _SYSTEM_TURN,
            TurnSpec(
                ("conversations[].value",),
                role_at="conversations[].from",
                aliases={"human": "user", "gpt": "assistant"},
            ),
        ),
        ("system",),
    ),
    _make_prompt_response_layout("prompt_completion", ("prompt",), "completion"),
    _make_prompt_response_layout("prompt_response", ("prompt",), "response"),
    _make_prompt_response_layout("question_answer", ("question",), "answer"),
    _make_prompt_response_layout(
        "instruction_output", ("instruction", "input"), "output", "input"
    ),
    _make_prompt_response_layout(
        "instruction_response", ("instruction", "context"), "response", "context"
    ),
)


def normalise_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Map each ``record`` to its ``fingerprint``, ``layout`` and ``turns``, an array of (role, text) structs.

    A record is a JSON string, a variant or a struct. ``conv_id`` and ``position`` (the record's order
    in the conversation) pass through, even if null; other columns are ignored. A null role or text
    becomes an empty string, and an empty turn is dropped if all its text paths are optional. Null,
    malformed and unmatched records get a null ``layout`` and ``turns``. Duplicate rows are preserved.
    """
    known_paths = sorted(
        {path for layout in layouts for paths in layout.path_sets() for path in paths}
    )
    converters = {StringType: "try_parse_json", VariantType: ""}
    as_variant = converters.get(
        type(records.schema["record"].dataType), "to_variant_object"
    )
    paths = _nested_paths(
        "record", depth=1 + max(path.count(".") for path in known_paths)
    )
    fingerprint = _fingerprint(
        f"sort_array(array_intersect({paths}, {_array_literal(known_paths)}))"
    )

    layout_cases = (
        f"WHEN fingerprint IN ({comma_join(_fingerprint(_array_literal(paths)) for paths in layout.path_sets())}) "
        f"THEN {_string_literal(layout.name)}"
        for layout in layouts
    )
    turn_cases = (
        f"WHEN {_string_literal(layout.name)} THEN concat({comma_join(_extract_turns(turn, layout) for turn in layout.turns)})"
        for layout in layouts
    )
    return (
        records.select(
            "conv_id", "position", *aliased_columns(record=f"{as_variant}(record)")
        )
        .select("*", *aliased_columns(fingerprint=fingerprint))
        .select("*", *aliased_columns(layout=f"CASE {' '.join(layout_cases)} END"))
        .select(
            "conv_id",
            "position",
            "fingerprint",
            "layout",
            *aliased_columns(turns=f"CASE layout {' '.join(turn_cases)} END"),
        )
    )


def _nested_paths(value: str, depth: int) -> str:
    """Build a SQL expression listing an object's field paths up to ``depth`` levels, including those inside arrays."""
    entry, item = f"entry{depth}", f"item{depth}"
    paths = f"array({entry}.key)"
    if depth > 1:
        items = f"try_cast({entry}.value AS ARRAY<VARIANT>)"
        item_paths = f"array_distinct(flatten(transform({items}, {item} -> {_nested_paths(item, depth - 1)})))"
        array_paths = (
            f"transform({item_paths}, path -> concat({entry}.key, '[].', path))"
        )
        object_paths = f"transform({_nested_paths(f'{entry}.value', depth - 1)}, path -> concat({entry}.key, '.', path))"
        paths = f"concat({paths}, coalesce({array_paths}, {object_paths}))"
    entries = f"map_entries(try_cast({value} AS MAP<STRING, VARIANT>))"
    return f"coalesce(flatten(transform({entries}, {entry} -> {paths})), array())"


def _extract_turns(turn: TurnSpec, layout: Layout) -> str:
    array_path, separator, _ = (turn.role_at or "").partition("[].")
    source, prefix = (
        ("message", array_path + separator) if separator else ("record", "")
    )
    role = (
        _extract_text(source, turn.role_at.removeprefix(prefix))
        if turn.role_at
        else _string_literal(turn.role)
    )
    if turn.aliases:
        aliases = comma_join(
            _string_literal(name) for pair in turn.aliases.items() for name in pair
        )
        role = f"coalesce(try_element_at(map({aliases}), {role}), {role})"
    texts = comma_join(
        f"nullif({_extract_text(source, path.removeprefix(prefix))}, '')"
        for path in turn.text
    )
    turn_struct = rf"named_struct('role', coalesce({role}, ''), 'text', concat_ws('\n\n', {texts}))"

    sources = (
        _extract_value("record", array_path, "ARRAY<VARIANT>")
        if separator
        else "array(record)"
    )
    turns = f"transform({sources}, message -> {turn_struct})"
    return (
        f"filter({turns}, turn -> turn.text != '')"
        if set(turn.text) <= set(layout.optional)
        else turns
    )


def _extract_text(source: str, path: str) -> str:
    """Build a SQL expression for the text at ``path``, concatenating array elements or falling back to a scalar."""
    array_path, separator, subpath = path.partition("[].")
    scalar_text = _extract_value(source, array_path, "STRING")
    if not separator:
        return scalar_text
    parts = f"transform({_extract_value(source, array_path, 'ARRAY<VARIANT>')}, part -> {_extract_text('part', subpath)})"
    return f"coalesce(array_join({parts}, ''), {scalar_text})"


def _extract_value(source: str, path: str, data_type: str) -> str:
    return f"try_variant_get({source}, {_string_literal(f'$.{path}')}, '{data_type}')"


def _with_parent_paths(paths: set[str]) -> set[str]:
    return paths | {
        path[:i].removesuffix("[]")
        for path in paths
        for i, char in enumerate(path)
        if char == "."
    }


def _fingerprint(sorted_paths: str) -> str:
    return f"xxhash64(array_join({sorted_paths}, ','))"


def _array_literal(values: Sequence[str]) -> str:
    return f"array({comma_join(map(_string_literal, values))})"


def _string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
