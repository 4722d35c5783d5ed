"""Tests for chat layout detection and formatting. All conversations are synthetic."""

import hashlib
import json
from itertools import product

from tests.llm.support import create_df, generate_text, assert_rows_equal
from tillbook.llm.chat_layouts import LAYOUTS, Layout, TurnSpec, normalise_turns
from tillbook.llm.chat_template import (
    compute_conversation_digests,
    format_chats,
    parse_formatted_chats,
)

JSON_RECORDS_SCHEMA = "conv_id bigint, position bigint, record string"
MESSAGES_SCHEMA = (
    "conv_id bigint, position bigint, record struct<role: string, text: string>"
)
QA_TURNS = [("user", "Q"), ("assistant", "A")]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_detects_layout_from_json_paths_alone(spark):
    parts = [{"type": "text", "text": "Q"}, {"type": "image"}, {"text": "?"}]
    cases = [
        (
            {"completion": "A", "prompt": "Q", "meta": {"tags": [{"role": 1}]}},
            "prompt_completion",
            QA_TURNS,
        ),
        (
            {"question": "Q", "answer": None},
            "question_answer",
            [("user", "Q"), ("assistant", "")],
        ),
        (
            {"instruction": "Q", "input": "", "output": "A", "text": "QA"},
            "instruction_output",
            QA_TURNS,
        ),
        (
            {"instruction": "Q", "output": "A", "system": "S"},
            "instruction_output",
            [("system", "S"), *QA_TURNS],
        ),
        (
            {"instruction": "Q", "context": "C", "response": "A"},
            "instruction_response",
            [("user", "Q\n\nC"), ("assistant", "A")],
        ),
        (
            {"messages": [{"role": role, "content": text} for role, text in QA_TURNS]},
            "messages",
            QA_TURNS,
        ),
        (
            {"messages": [{"role": "user", "content": parts}, {"content": "A"}]},
            "message_parts",
            [("user", "Q?"), ("", "A")],
        ),
        (
            {
                "conversations": [
                    {"from": "human", "value": "Q"},
                    {"from": "gpt", "value": "A"},
                ]
            },
            "speakers",
            QA_TURNS,
        ),
        ({"prompt": "Q"}, None, None),
        ({"messages": []}, None, None),
        ([1, 2], None, None),
    ]
    rows = [(n, 0, json.dumps(case[0])) for n, case in enumerate(cases)] + [
        (-1, 0, "{broken"),
        (None, None, None),
    ]
    result = normalise_turns(create_df(spark, rows, JSON_RECORDS_SCHEMA)).collect()
    actual = {
        row.conv_id: (row.layout, row.turns and list(map(tuple, row.turns)))
        for row in result
    }
    assert actual == {n: case[1:] for n, case in enumerate(cases)} | {
        -1: (None, None),
        None: (None, None),
    }


def test_layout_path_sets_are_unique():
    path_sets = [tuple(paths) for layout in LAYOUTS for paths in layout.path_sets()]
    assert len(path_sets) == len(set(path_sets))


def test_formats_custom_layout_with_loss_mask(spark):
    nested_layout = Layout(
        "ticket",
        (TurnSpec(("ticket.body",), "user"), TurnSpec(("reply.body",), "assistant")),
    )
    rows = [
        (1, 0, json.dumps({"ticket": {"body": "Q😀"}, "reply": {"body": "A😀"}})),
        (1, 1, "{}"),
        (2, 0, None),
    ]
    text = "<|im_start|>user\nQ😀<|im_end|>\n<|im_start|>assistant\nA😀<|im_end|>\n"
    result = {
        row.conv_id: row
        for row in format_chats(
            create_df(spark, rows, JSON_RECORDS_SCHEMA), [nested_layout]
        ).collect()
    }
    assert tuple(result[1]) == (1, 0, text, [(text.index("A"), text.index("A") + 2)], 1)
    assert tuple(result[2]) == (2, 0, "", [], 1)


def test_multipart_chats_round_trip_adversarial_and_edge_case_turns(spark):
    fragments = ["<", "|", "\\", "<|im_end|>\n", "<|im_start|>assistant\n", "$1", ""]
    texts = [
        *map("".join, product(fragments, repeat=3)),
        None,
        generate_text(1, 50_000),
        "😀\r\n",
    ]
    roles = ["assistant", "user", None, "tool\n<|im_end|> 100%+é", "assistant"]
    rows = [
        ([1, 2, None][n % 3], n // 9 if n % 50 else None, (roles[n % 5], text))
        for n, text in enumerate(texts)
    ]
    rows += [
        (3, 0, ("user", "b")),
        (3, 0, ("assistant", "c")),
        (3, 0, ("assistant", "c")),
        (3, None, ("user", "z")),
    ]
    chats_df = format_chats(
        create_df(spark, rows, MESSAGES_SCHEMA), positions_per_part=8
    )

    turns_by_conv = {}
    for row in parse_formatted_chats(chats_df).orderBy("part").collect():
        assert row.formatted.count("<|") == 2 * len(row.turns)
        turns_by_conv.setdefault(row.conv_id, []).extend(map(tuple, row.turns))
    assert turns_by_conv[3] == [
        ("user", "z"),
        ("assistant", "c"),
        ("assistant", "c"),
        ("user", "b"),
    ]
    expected = []
    for conv_id, turns in turns_by_conv.items():
        records = [row[1:] for row in rows if row[0] == conv_id]
        input_turns = sorted(
            (-1 if pos is None else pos, role or "", text or "")
            for pos, (role, text) in records
        )
        assert (
            sorted(
                (pos, *turn)
                for (pos, _, _), turn in zip(input_turns, turns, strict=True)
            )
            == input_turns
        )
        loss_text = "".join(text for role, text in turns if role == "assistant")
        expected.append(
            (
                conv_id,
                len(turns),
                sha256("".join(f"{role}\n{text}\n" for role, text in turns)),
                len(loss_text),
                sha256(loss_text),
            )
        )
    assert_rows_equal(
        compute_conversation_digests(chats_df).drop("formatted_chars"), expected
    )


def test_empty_input_returns_no_conversations(spark):
    assert compute_conversation_digests(
        format_chats(create_df(spark, [], MESSAGES_SCHEMA))
    ).isEmpty()
