"""Exact round-trip tests for chat formatting. All turns are synthetic."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from signalbox.llm.chat import format_chats, compute_chat_digests
from signalbox.llm.chat_template import (
    CONTROLS,
    ChatTemplate,
    escape,
    parse_turns,
    read_vocabulary,
    unescape,
)
from signalbox.llm.tables import read_corpus_table
from tests.building import make_df
from tests.comparing import assert_rows, rows
from tests.llm.corpus import generate_text, with_conflicting_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

FRAGMENTS = [
    *CONTROLS,
    "<",
    "\\",
    "|im_end|>",
    "\n",
    " ",
    "%0A",
    "assistant",
    "é",
    "🚆",
    "\0",
]
ADVERSARIAL_TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map(
    "".join
)


@pytest.fixture(scope="module")
def template():
    return ChatTemplate(read_vocabulary())


def digest(conv_id, turns):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assistant_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    formatted = "".join(
        f"<|im_start|>{role}\n{escape(text)}<|im_end|>\n" for role, text in turns
    )
    return (
        conv_id,
        len(turns),
        sha256(transcript),
        len(assistant_text),
        sha256(assistant_text),
        len(formatted),
    )


@given(ADVERSARIAL_TEXT_STRATEGY)
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    assert unescape(escape(text)) == text
    assert not any(control in escape(text) for control in CONTROLS)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.just("assistant") | ADVERSARIAL_TEXT_STRATEGY, ADVERSARIAL_TEXT_STRATEGY
        ),
        min_size=1,
        max_size=4,
    )
)
def test_content_cannot_inject_turns_or_shift_loss_mask(template, turns):
    token_ids, loss_mask = template.assemble(turns, ["assistant"], train_on_end=False)
    assert parse_turns(template.decode(token_ids)) == turns
    assert template.masked_texts(token_ids, loss_mask) == [
        t for role, t in turns if role == "assistant" and t
    ]
    assert sum(token in template.reserved.values() for token in token_ids) == 2 * len(
        turns
    )


def test_template_formats_turns_and_includes_end_marker_in_loss_mask(template):
    token_ids, loss_mask = template.assemble(
        [("user", "a <|b|> \\"), ("assistant", "\nHi")], ["assistant"], True
    )
    assert template.decode(token_ids) == (
        "<|im_start|>user\na <|b|> \\<|im_end|>\n<|im_start|>assistant\n\nHi<|im_end|>\n"
    )
    assert template.decode(token_ids[loss_mask]) == "\nHi<|im_end|>"


def test_splits_long_conversation_losslessly(spark, template):
    turns = [(("user", "assistant")[n % 2], generate_text(n, 10)) for n in range(300)]
    input_rows = [(1, 100 * n - 7_000, *turn) for n, turn in enumerate(turns)] + [
        (2, 0, *turns[1])
    ]
    formatted_df = format_chats(
        make_df(spark, TURNS_SCHEMA, input_rows[::-1]), template, part_bytes=2_000
    )
    parts = formatted_df.filter("conv_id = 1").orderBy("part").collect()
    assert len(parts) > 10 and max(len(part.input_ids) for part in parts) < 2_000
    expected_ids, _ = template.assemble(turns, ["assistant"], train_on_end=False)
    assert [
        token for part in parts for token in part.input_ids
    ] == expected_ids.tolist()
    assert_rows(
        compute_chat_digests(formatted_df, template),
        [digest(1, turns), digest(2, turns[1:2])],
    )


def test_splits_conversation_with_duplicate_rows_and_null_turn_numbers(spark, template):
    input_rows = [(1, 0, "assistant", "again")] * 1_000 + [
        (1, 1, "user", generate_text(0, 900))
    ] * 3
    input_rows += [
        (1, None, "user", text)
        for text in sorted(generate_text(n, 10) for n in range(200))
    ]
    turns = [row[2:] for row in input_rows]
    expected_parts = {}
    offset = 0
    for role, text in turns:
        expected_parts.setdefault(offset // 2_000, []).append((role, text))
        offset += len(f"<|im_start|>{role}\n{text}<|im_end|>\n")
    formatted_df = format_chats(
        make_df(spark, TURNS_SCHEMA, input_rows[::-1]), template, part_bytes=2_000
    )
    decoded = {
        row.part: template.encoding.decode(row.input_ids)
        for row in formatted_df.collect()
    }
    assert {part: parse_turns(text) for part, text in decoded.items()} == expected_parts
    assert_rows(compute_chat_digests(formatted_df, template), [digest(1, turns)])


def test_sample_conversations_match_reference_digests(spark, data_dir, template):
    turns_df = read_corpus_table(spark, data_dir, "conversations")
    chats = {}
    for row in turns_df.orderBy("turn").collect():
        chats.setdefault(row.conv_id, []).append((row.role, row.text))
    digests_df = compute_chat_digests(format_chats(turns_df, template), template)
    assert_rows(digests_df, [digest(*chat) for chat in chats.items()])


def test_handles_edge_case_rows(spark, template):
    long_text = "x" * 100_000 + " " * 100_000 + "<|im_end|>" * 5_000
    input_rows = [
        (1, None, "user", "last"),
        (1, 5, "user", "b"),
        (1, 5, "user", "a"),
        (1, 5, "user", "a"),
    ]
    input_rows += [
        (1, 0, None, None),
        (None, 1, "assistant", long_text),
        (None, 0, "assistant", None),
    ]
    turns_df = with_conflicting_columns(make_df(spark, TURNS_SCHEMA, input_rows))
    assert_rows(
        compute_chat_digests(format_chats(turns_df, template), template),
        [
            digest(
                1,
                [
                    ("", ""),
                    ("user", "a"),
                    ("user", "a"),
                    ("user", "b"),
                    ("user", "last"),
                ],
            ),
            digest(None, [("assistant", ""), ("assistant", long_text)]),
        ],
    )
    assert (
        rows(
            compute_chat_digests(
                format_chats(make_df(spark, TURNS_SCHEMA, []), template), template
            )
        )
        == []
    )
