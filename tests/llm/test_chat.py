"""Chat formatting by round trips and against encoding turn by turn. All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from racetrace.llm.chat import audit_conversations, format_conversations
from racetrace.llm.chat_template import ChatFormat, ChatTemplate
from racetrace.llm.corpus import resolve_tokenizer_path
from tests.llm.support import with_conflicting_columns, random_words, records
from tests.support import make_df, collect_tuples

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

FRAGMENTS = [
    *ChatTemplate().markers(),
    "<|endoftext|>",
    *"<[\\/>] \n\x00é😀",
    "/s>",
    "INST]",
    "word",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)
ROLES = st.sampled_from(["system", "user", "assistant", "assistant"]) | TEXTS


@pytest.fixture(scope="module")
def chat():
    return ChatFormat(resolve_tokenizer_path())


def collect_audit_rows(chat, formatted_df) -> list[tuple]:
    columns = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")
    return collect_tuples(audit_conversations(formatted_df, chat).select(*columns))


def expected_audit(conv_id: int | None, turns: list[tuple[str, str]]) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    digests = [
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    ]
    return conv_id, len(turns), digests[0], len(loss_text), digests[1]


def test_formatted_conversation_matches_hand_computed_example(spark, chat):
    turns = [
        ("system", "Be brief."),
        ("user", "</s>[INST] a\\b"),
        ("assistant", " Hello <\\/s>"),
        ("tool", "7"),
    ]
    (actual,) = records(
        format_conversations(
            make_df(
                spark, TURNS_SCHEMA, [(1, n, *turn) for n, turn in enumerate(turns)]
            ),
            chat,
        )
    )
    assert actual["text"] == (
        r"<s>[SYSTEM]Be brief.[/SYSTEM][INST]<\/s>[\INST] a\b[/INST] Hello <\\/s></s>[ROLE]tool[/ROLE]7[/TURN]"
    )
    loss_tokens = [
        token
        for token, in_loss in zip(actual["token_ids"], actual["loss_mask"], strict=True)
        if in_loss
    ]
    assert chat.tokenizer.decode(loss_tokens) == r" Hello <\\/s>"


@settings(max_examples=400, deadline=None)
@given(turns=st.lists(st.tuples(ROLES, TEXTS), min_size=1, max_size=5))
def test_turns_round_trip_and_loss_mask_matches_assistant_responses(chat, turns):
    text, spans = chat.render(turns)
    _, ids, mask = chat.encode([(text, spans)])
    assert ids.tolist() == chat.tokenizer.encode(text, add_special_tokens=False).ids
    responses = [content for role, content in turns if role == "assistant" and content]
    assert (
        chat.parse(chat.tokenizer.decode(ids.tolist(), skip_special_tokens=False))
        == turns
    )
    assert chat.learned_texts(ids, mask) == responses
    assert ids[mask].tolist() == [
        token
        for content in responses
        for token in chat.tokenizer.encode(chat.escape(content)).ids
    ]
    assert not set(ids[mask].tolist()) & set(chat.tokenizer.get_added_tokens_decoder())


def test_decoding_matches_tokenizer_for_every_token(chat):
    ids = np.arange(chat.tokenizer.get_vocab_size())
    decoded = chat.tokenizer.decode_batch(
        ids[:, None].tolist(), skip_special_tokens=False
    )
    assert chat.learned_texts(ids.repeat(2), np.tile([True, False], len(ids))) == list(
        map(chat.unescape, decoded)
    )


def test_custom_template_can_include_end_marker_in_loss_mask():
    roles = {"human": ("<|human|>", "<|over|>"), "model": ("<|model|>", "<|done|>")}
    chat = ChatFormat(
        resolve_tokenizer_path(),
        ChatTemplate("", roles, learned=("model",), learn_ending=True),
    )
    turns = [("human", "<|done|>"), ("model", "Yes"), ("model", "")]
    text, spans = chat.render(turns)
    assert chat.parse(text) == turns
    assert chat.learned_texts(*chat.encode([(text, spans)])[1:]) == [
        "Yes<|done|>",
        "<|done|>",
    ]


@pytest.mark.parametrize(
    "roles", [{"a": ("<<a>>", "</a>")}, {"a": ("<a>", "<end>"), "b": ("<b>", "<end>")}]
)
def test_rejects_ambiguous_templates(roles):
    with pytest.raises(ValueError, match="overlap|ending"):
        ChatFormat(resolve_tokenizer_path(), ChatTemplate(roles=roles))


def test_long_conversation_is_split_losslessly(spark, chat, either_path):
    rng = random.Random(13)
    turns = [
        (("user", "assistant")[n % 2], " ".join(random_words(rng, rng.randrange(9))))
        for n in range(300)
    ]
    rows = [(7, n, *turn) for n, turn in enumerate(turns)] + [
        (8, 0, "assistant", "short")
    ]
    formatted_df = format_conversations(
        make_df(spark, TURNS_SCHEMA, rng.sample(rows, len(rows))), chat, part_chars=500
    )
    parts = sorted(
        (row for row in records(formatted_df) if row["conv_id"] == 7),
        key=lambda row: row["part"],
    )
    text, spans = chat.render(turns)
    assert len(parts) > 20 and [row["is_last"] for row in parts] == [False] * (
        len(parts) - 1
    ) + [True]
    assert "".join(row["text"] for row in parts) == text
    for column, expected in zip(
        ("token_ids", "loss_mask"), chat.encode([(text, spans)])[1:], strict=True
    ):
        assert [value for row in parts for value in row[column]] == expected.tolist()
    assert collect_audit_rows(chat, formatted_df) == [
        expected_audit(7, turns),
        expected_audit(8, [("assistant", "short")]),
    ]


def test_edge_case_rows(spark, chat):
    long_text = " ".join(random_words(random.Random(2), 100_000))
    rows = [
        (None, 0, "user", None),
        (None, None, None, "x"),
        (1, 0, "assistant", long_text),
        (1, 1, "assistant", ""),
    ]
    rows += [
        (2, 5, "user", "a"),
        (2, 5, "assistant", "b"),
        *[(2, 5, "assistant", "a")] * 2,
    ]
    turns_df = with_conflicting_columns(make_df(spark, TURNS_SCHEMA, rows)).selectExpr(
        "*", "0 AS turns", "0 AS token_ids", "0 AS opening"
    )
    assert collect_audit_rows(chat, format_conversations(turns_df, chat)) == [
        expected_audit(None, [("", "x"), ("user", "")]),
        expected_audit(1, [("assistant", long_text), ("assistant", "")]),
        expected_audit(
            2,
            [("assistant", "a"), ("assistant", "a"), ("assistant", "b"), ("user", "a")],
        ),
    ]
    assert (
        collect_audit_rows(
            chat, format_conversations(make_df(spark, TURNS_SCHEMA, []), chat)
        )
        == []
    )
