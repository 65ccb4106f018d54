"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random

from pyspark.sql.functions import col, size

from tablewright.llm.chat_format import (
    SPECIAL_TOKENS,
    audit_conversations,
    format_conversations,
    extract_loss_text,
    parse_turns,
)
from tablewright.llm.content_parts import PART_FIELDS, text_parts
from tablewright.llm.tables import CONVERSATIONS
from tests.compare import assert_same_rows, get_physical_plan, rows
from tests.llm.corpus import LONG_TEXT, with_conflicting_columns
from tests.tables import table

PARTS = ", ".join(f"{name}: {dtype}" for name, dtype in PART_FIELDS.items())
MESSAGES = f"conv_id bigint, turn bigint, role string, parts array<struct<{PARTS}>>"


def make_messages(spark, data):
    turns_df = with_conflicting_columns(table(spark, CONVERSATIONS, data))
    return turns_df.withColumn("parts", text_parts(col("text")))


def test_replaces_attachments_with_placeholders_in_order(spark):
    user_parts = [
        {"type": "image", "uri": "cat.png", "width": 57, "height": 28},
        {"type": "text", "text": "🎧 [IMAGE]?"},
        {"type": "audio", "uri": "purr.wav", "seconds": 1.5},
    ]
    assistant_parts = [
        {"type": "text", "text": "See"},
        {"type": "document", "pages": -1},
    ]
    data = [
        (1, 2, "assistant", assistant_parts),
        (1, 1, "user", user_parts),
        (1, 0, "system", None),
    ]
    formatted_df = format_conversations(table(spark, MESSAGES, data), train_on_end=True)
    (row,) = formatted_df.collect()
    assert row.text == (
        "<s>[SYSTEM][/SYSTEM][INST][IMAGE]\n🎧 [\\IMAGE]?\n[AUDIO][/INST]"
        "[ASSISTANT]See\n[DOCUMENT]</s>"
    )
    assert list(map(tuple, row.attachments)) == [
        ("image", "cat.png", 3, row.text.index("[IMAGE]")),
        ("audio", "purr.wav", 50, row.text.index("[AUDIO]")),
        ("document", None, 256, row.text.index("[DOCUMENT]")),
    ]
    assert row.attachment_tokens == 309
    assert [row.text[start:end] for start, end in row.loss_spans] == [
        "See\n[DOCUMENT]</s>"
    ]
    assert "Python" not in get_physical_plan(formatted_df)


def test_arbitrary_roles_and_text_round_trip(spark):
    rng = random.Random(0)
    fragments = [*SPECIAL_TOKENS, "<", "[", "\\", "/s>", "INST]", "\n", "é"]

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    roles = ["user", "assistant", "system"]
    turns = [
        (rng.choice([*roles, generate_adversarial_text()]), generate_adversarial_text())
        for _ in range(1_200)
    ]
    chats = [turns[start : start + 6] for start in range(0, len(turns), 6)]
    data = [
        (conv_id, turn, *message)
        for conv_id, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    text = col("text")
    formatted_df = format_conversations(make_messages(spark, data[::-1])).orderBy(
        "conv_id"
    )
    assert rows(
        formatted_df.select(
            parse_turns(text), extract_loss_text(text, col("loss_spans"))
        )
    ) == [
        (chat, "".join(content for role, content in chat if role == "assistant"))
        for chat in chats
    ]


def test_orders_ties_nulls_and_duplicates_deterministically(spark):
    data = [(1, None, "user", "last"), (1, 0, "user", "b"), (1, 0, None, None)]
    data += [(1, 0, "user", "a"), (1, 0, "user", "a"), (None, 5, "user", "")]
    expected_text = "<s>[ROLE][SAYS][/ROLE]" + "".join(
        f"[INST]{x}[/INST]" for x in ("a", "a", "b", "last")
    )
    formatted_df = format_conversations(make_messages(spark, data)).select(
        "conv_id", "text", "loss_spans"
    )
    assert_same_rows(
        formatted_df, [(1, expected_text, []), (None, "<s>[INST][/INST]", [])]
    )
    assert audit_conversations(format_conversations(make_messages(spark, []))).isEmpty()


def test_splits_oversized_conversation_into_segments_without_data_loss(spark):
    texts = [LONG_TEXT, *map(str, range(2_999))]
    data = [(1, turn, "assistant", text) for turn, text in enumerate(texts)]
    formatted_df = format_conversations(make_messages(spark, data))
    assert_same_rows(
        formatted_df.select(size("loss_spans")), [(1024,), (1024,), (952,)]
    )
    transcript = "".join(f"assistant\n{text}\n" for text in texts)
    loss_text = "".join(texts)
    transcript_hash, loss_hash = (
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    assert audit_conversations(formatted_df).first()[:5] == (
        1,
        3_000,
        transcript_hash,
        len(loss_text),
        loss_hash,
    )
