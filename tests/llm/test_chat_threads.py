"""Tests for threading messages into reply order by quoted text. All conversations are synthetic."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from dealmeter.llm import queries
from dealmeter.llm.chat_threads import render_conversations, thread_messages
from tests.llm.support import generate_text, make_table
from tests.support import physical_plan, rows

SCHEMA = "conv_id long, turn long, role string, text string"


def test_conversations_without_quotes_preserve_turn_order(spark, typical):
    expected = defaultdict(str)
    turns = pq.read_table(typical / "conversations.parquet").sort_by("turn")
    for row in turns.to_pylist():
        expected[
            row["conv_id"]
        ] += f"<|im_start|>{row['role']}\n{row['text']}<|im_end|>\n"

    chats_df = queries.formatted_chats(spark, str(typical))

    assert rows(chats_df, "conv_id", "text") == sorted(expected.items())
    assert not re.search("Python|Arrow|Pandas", physical_plan(chats_df))


def test_rendering_adds_no_shuffle(spark, typical):
    messages_df = thread_messages(
        queries.read_table(spark, str(typical), "conversations")
    )

    thread_plan, render_plan = map(
        physical_plan, (messages_df, render_conversations(messages_df))
    )

    assert (
        render_plan.count("hashpartitioning")
        == thread_plan.count("hashpartitioning")
        > 0
    )


def test_quotes_are_resolved_to_parents_and_stripped(spark):
    code_block = "```\n>>> Which port is it?\n```"
    texts = [
        "The build fails on my machine. Which port is it?",
        "Unrelated: lunch at noon?",
        "On Monday, Sam wrote:\n> the BUILD fails\n> on my machine\n\nClean it first.",
        "> Unrelated: lunch at noon?\r\nYes.",
        "> > The build fails on my machine.\n> Clean it first.\nThat helped, as 2 > 1.",
        f"> From a book that nobody here wrote.\n{code_block}",
        ">> Which port is it?\n> lost in between\n8080",
    ]
    turns = [(1, 10 * turn, "user", text) for turn, text in enumerate(texts)]
    other_conversation = [(2, 0, "user", "> Yes.\nToo early."), (2, 1, "user", "Yes.")]

    messages_df = thread_messages(make_table(spark, turns + other_conversation, SCHEMA))

    assert rows(messages_df.drop("role", "part")) == [
        (1, 0, 0, texts[0], None, 0),
        (1, 1, 10, texts[1], None, 0),
        (1, 2, 30, "Yes.", 10, 1),
        (1, 3, 20, "Clean it first.", 0, 1),
        (1, 4, 40, "That helped, as 2 > 1.", 20, 2),
        (1, 5, 50, code_block, None, 1),
        (1, 6, 60, "8080", 0, 2),
        (2, 0, 0, "Too early.", None, 1),
        (2, 1, 1, "Yes.", None, 0),
    ]


def test_long_random_thread_is_ordered_depth_first_and_split_into_parts(spark):
    rng = random.Random(0)
    replies = defaultdict(list)
    turns = [(7, 0, "user", "Message 0.")]
    for turn in range(1, 500):
        parent = rng.choice([0, turn - 1, turn - 1, rng.randrange(turn)])
        replies[parent].append(turn)
        quote = f"> Message {parent}.\n" if parent < turn - 1 or turn % 2 else ""
        turns.append((7, turn, "user", f"{quote}Message {turn}."))
    order, stack = [], [0]
    while stack:
        order.append(stack.pop())
        stack += reversed(replies[order[-1]])

    parts = render_conversations(
        thread_messages(make_table(spark, turns, SCHEMA), 128), "%s: %s\n"
    )

    parts = rows(parts, "part", "n_messages", "text")
    assert [part[:2] for part in parts] == [(0, 128), (1, 128), (2, 128), (3, 116)]
    assert "".join(text for *_, text in parts) == "".join(
        f"user: Message {turn}.\n" for turn in order
    )


@pytest.mark.parametrize("part_messages", [1, 128])
def test_threads_edge_case_rows(spark, part_messages):
    long_text = generate_text(0, 60_000)
    quoted_text = "".join(f"> {word}\n" for word in long_text.split())
    turns = [
        (None, 0, None, None),
        (None, None, "user", ""),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
    ]
    turns += [(2, 0, "user", long_text), (2, 1, "user", quoted_text)]

    threaded = rows(thread_messages(make_table(spark, turns, SCHEMA), part_messages))

    assert all(row[-1] == row[1] // part_messages for row in threaded)
    messages = [row[:-1] for row in threaded]
    assert messages[:2] == [
        (None, 0, None, "user", "", None, 0),
        (None, 1, 0, "unknown", "", None, 0),
    ]
    assert [row[1] for row in messages[2:4]] == [0, 1] and {
        row[4] for row in messages[2:4]
    } == {"a", "b"}
    assert messages[4:] == [
        (2, 0, 0, "user", long_text, None, 0),
        (2, 1, 1, "user", "", 0, 1),
    ]


def test_empty_input_returns_no_conversations(spark):
    assert (
        rows(render_conversations(thread_messages(make_table(spark, [], SCHEMA)))) == []
    )
