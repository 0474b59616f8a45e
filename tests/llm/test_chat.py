"""Tests for chat formatting. All conversations are synthetic."""

import random

import pytest

from tallyhouse.llm.chat import (
    BRACKET_TEMPLATE,
    CHATML_TEMPLATE,
    ChatTemplate,
    format_conversations,
)
from tests.llm.corpora import make_table, with_conflicting_columns


def get_loss_span_texts(row) -> list[str]:
    return [row.text[span.start : span.end] for span in row.loss_spans]


def test_formats_conversation_with_bracket_and_chatml_templates(spark):
    turns = [
        (1, 2, "assistant", "né </s>"),
        (1, 0, "system", "Be brief"),
        (1, 1, "user", "a\\b"),
        (1, 3, "tool", "4"),
    ]
    (row,) = format_conversations(make_table(spark, "conversations", turns)).collect()
    assert (
        row.text
        == "<s>[SYS]Be brief[/SYS][INST]a\\b[/INST][OUT]né <\\/s></s>[ROLE]tool[/ROLE]4[/TURN]"
    )
    assert (row.n_turns, get_loss_span_texts(row)) == (4, ["né <\\/s>"])

    (row,) = format_conversations(
        make_table(spark, "conversations", turns[:1]), CHATML_TEMPLATE
    ).collect()
    assert (row.text, get_loss_span_texts(row)) == (
        "<|im_start|>assistant<|im_sep|>né </s><|im_end|>",
        ["né </s><|im_end|>"],
    )


def test_adversarial_texts_round_trip_with_and_without_splitting(spark):
    rng = random.Random(1)
    fragments = [
        *BRACKET_TEMPLATE.controls,
        "<",
        "[",
        "\\",
        "/s>",
        "INST]",
        "$1",
        "\n",
        "🙂",
        "a",
    ]

    def generate_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    turn_counts = {0: 300} | {conv_id: rng.randint(1, 6) for conv_id in range(1, 150)}
    conversations = {
        c: [
            (rng.choice(["user", "assistant", generate_text()]), generate_text())
            for _ in range(n)
        ]
        for c, n in turn_counts.items()
    }
    turns_df = make_table(
        spark,
        "conversations",
        [
            (c, n, *turn)
            for c in conversations
            for n, turn in enumerate(conversations[c])
        ],
    )

    unsplit = {row.conv_id: row for row in format_conversations(turns_df).collect()}
    pieces = sorted(
        format_conversations(turns_df, section_turns=16, piece_bytes=100).collect()
    )
    assert (
        len({row.section for row in pieces}) == 19
        and max(row.piece for row in pieces) > 1
    )
    for conv_id, expected in conversations.items():
        assert list(BRACKET_TEMPLATE.parse(unsplit[conv_id].text)) == expected
        assert [
            *map(BRACKET_TEMPLATE.unescape, get_loss_span_texts(unsplit[conv_id]))
        ] == [t for role, t in expected if role == "assistant"]
        conv_pieces = [row for row in pieces if row.conv_id == conv_id]
        assert "".join(row.text for row in conv_pieces) == unsplit[conv_id].text
        assert [
            text for row in conv_pieces for text in get_loss_span_texts(row)
        ] == get_loss_span_texts(unsplit[conv_id])


def test_handles_edge_case_rows(spark):
    long_text = "é" * 2_000_000
    turns = [
        (None, 0, "user", None),
        (1, 0, "user", "b"),
        *[(1, 0, "user", "a")] * 2,
        (1, None, None, "c"),
    ]
    turns_df = make_table(
        spark,
        "conversations",
        [*turns, (2, -5, "assistant", long_text), (2, 2**62, "assistant", "")],
    )
    actual = {
        row.conv_id: row
        for row in format_conversations(with_conflicting_columns(turns_df)).collect()
    }
    assert actual[None].text == "<s>[INST][/INST]"
    assert (
        actual[1].text
        == "<s>[ROLE][/ROLE]c[/TURN][INST]a[/INST][INST]a[/INST][INST]b[/INST]"
    )
    assert get_loss_span_texts(actual[2]) == [long_text, ""]
    assert format_conversations(make_table(spark, "conversations", [])).collect() == []


@pytest.mark.parametrize(
    "controls", [("<<a>", "<b>", "<c>"), ("<a>", "<a>b", "<c>"), ("<a>", "\n", "<c>")]
)
def test_rejects_template_vulnerable_to_control_token_injection(controls):
    with pytest.raises(ValueError):
        ChatTemplate(named_role=controls)
