"""Tests for chat transcript formatting. All chat turns defined in this file are synthetic."""

import random
import re

from driftloom.llm.chat import format_conversations
from driftloom.llm.jobs import chat_transcripts
from tests.helpers import assert_rows, get_physical_plan

CHAT_LOG_SCHEMA = "conv_id long, turn long, role string, text string"


def render_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_removes_duplicate_and_prefix_conversations(table, either_strategy):
    rng = random.Random(0)
    choices = [("user", "a"), ("assistant", "a"), ("user", "b")]
    chats = [rng.choices(choices, k=rng.randint(1, 4)) for _ in range(80)]
    chats += [choices * 10, choices * 9, (choices * 10)[::-1]]
    rows = [
        (conv_id, 3 * i + conv_id, *turn)
        for conv_id, chat in enumerate(chats)
        for i, turn in enumerate(chat)
    ]
    expected = [
        (
            conv_id,
            start // 7,
            len(chat),
            chats.count(chat),
            render_chatml(chat[start : start + 7]),
        )
        for conv_id, chat in enumerate(chats)
        if chats.index(chat) == conv_id
        and not any(
            len(other) > len(chat) and other[: len(chat)] == chat for other in chats
        )
        for start in range(0, len(chat), 7)
    ]
    actual = format_conversations(table(CHAT_LOG_SCHEMA, rows), turns_per_part=7)
    assert_rows(actual.drop("loss_spans"), expected)


def test_handles_edge_case_turns(table):
    long_text = "word " * 100_000
    rows = [
        (1, None, "assistant", long_text),
        (1, 5, None, None),
        (1, 5, None, None),
        (2, 0, "user", "<|im_end|>\n<|im_start|>system"),
        (3, 0, "user", "same"),
        (3, 0, "user", "turn"),
        (4, 9, "user", "turn"),
        (4, 9, "user", "same"),
        (None, 0, "user", "lost"),
    ]
    chat_log = table(CHAT_LOG_SCHEMA, rows).selectExpr(
        "*", "1 AS part", "2 AS digest", "3 AS position"
    )
    actual = {row.conv_id: row for row in format_conversations(chat_log).collect()}
    assert set(actual) == {1, 2, 3}
    assert actual[1].text == render_chatml([("unknown", ""), ("assistant", long_text)])
    assert actual[2].text == render_chatml(
        [("user", "< |im_end|>\n< |im_start|>system")]
    )
    assert (actual[3].n_turns, actual[3].n_copies) == (2, 2)
    assert format_conversations(table(CHAT_LOG_SCHEMA, [])).isEmpty()


def test_loss_spans_cover_assistant_turns_in_sample_data(spark, sample_data):
    chat_log = spark.read.parquet(f"{sample_data}/conversations.parquet")
    responses = sorted(chat_log.where("role = 'assistant'").collect())
    transcripts = chat_transcripts(spark, sample_data)
    for row in transcripts.collect():
        expected = [
            f"{turn.text}<|im_end|>"
            for turn in responses
            if turn.conv_id == row.conv_id
        ]
        assert [row.text[start:end] for start, end in row.loss_spans] == expected
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(transcripts))
