"""Tests that replies are linked to the messages they quote and that quotes are then stripped."""

import pytest

from tableshift.llm.chat import format_conversations
from tableshift.llm.queries import chat_transcripts
from tableshift.llm.quotes import strip_quotes
from tableshift.sources.scan import create_literal_df
from tests.llm.corpus import add_conflicting_columns, prose, read_sample_rows
from tests.support import to_multiset, compute_max_partition_fraction

CHAT_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

# A synthetic conversation.
SAMPLE_MESSAGES = [
    "Which train should I take? I leave from the north station on Monday.",
    "Take the early one.",
    "Unrelated: who has my umbrella?",
    "On Friday, Kim wrote:\r\n> I LEAVE from the north\r\n> station on Monday\r\n\r\nTake the bus.",
    "It is never on time.",
    "So true.\n\n> It is never on time.\n> Sam wrote:\n>> Take the early one.",
    "> Take the bus.\nWhich bus?\n> Words that nobody wrote.\nAnd when?",
    "> Thanks, found it.\nA quotation cannot come from the future.",
    "> > who has my umbrella\n> > Unrelated: who has my umbrella?\nThanks, found it.",
]


def run_format_conversations(spark, rows, **options) -> list:
    return format_conversations(
        add_conflicting_columns(create_literal_df(spark, rows, CHAT_SCHEMA)), **options
    ).collect()


def turns_of(thread) -> tuple:
    return tuple(message.turn for message in thread.messages)


def merge_thread_parts(parts: list) -> dict:
    """Return each thread's turns, text and quote link count, merged across its parts."""
    threads = {}
    for part in sorted(parts, key=lambda part: part.part):
        turns, text, n_quoted = threads.get(part.thread_id, ((), "", 0))
        threads[part.thread_id] = (
            turns + turns_of(part),
            text + part.text,
            n_quoted + part.n_quoted,
        )
    return threads


def test_links_replies_to_quoted_messages_at_any_depth(spark):
    rows = [(1, turn, "user", text) for turn, text in enumerate(SAMPLE_MESSAGES)]
    threads = run_format_conversations(spark, [*rows, (2, -1, "user", "Take the bus.")])
    quote_counts = {turns_of(thread): thread.n_quoted for thread in threads}
    assert quote_counts == {(0, 1, 2, 8): 1, (0, 3, 6, 7): 2, (1, 4, 5): 2, (-1,): 0}
    contents = {
        message.turn: message.content
        for thread in threads
        for message in thread.messages
    }
    assert [contents[3], contents[5], contents[6]] == [
        "Take the bus.",
        "So true.",
        "Which bus?\nAnd when?",
    ]


@pytest.mark.parametrize(
    "text", ["", " a\r\n\n b ", "2 > 1", "Kim wrote:\nhi", "```py\n>>> 1\n```"]
)
def test_text_without_quotes_is_unchanged(text):
    assert strip_quotes(text) == text


def test_sample_has_one_thread_per_conversation(spark, sample):
    expected = {}
    for row in sorted(
        read_sample_rows(sample, "conversations"), key=lambda row: row["turn"]
    ):
        line = "<|im_start|>{role}\n{text}<|im_end|>\n".format(**row)
        expected[row["conv_id"]] = expected.get(row["conv_id"], "") + line
    actual = chat_transcripts(spark, sample).select("conv_id", "text").collect()
    assert sorted(actual) == sorted(expected.items())


def test_handles_nulls_ties_duplicate_rows_and_long_texts(spark):
    long_text = prose(0, 100_000)
    rows = [
        (1, 0, None, None),
        (1, 1, "bot", "yes"),
        (1, 1, "bot", "yes"),
        (1, 1, "bot", "no"),
    ]
    rows += [
        (1, None, "user", "stray"),
        (None, 0, "user", long_text),
        (None, 5, "bot", ""),
    ]
    actual = {
        (thread.conv_id, *map(tuple, thread.messages))
        for thread in run_format_conversations(spark, rows)
    }
    assert actual == {
        (1, (0, "unknown", ""), (1, "bot", "yes")),
        (1, (0, "unknown", ""), (1, "bot", "no")),
        (1, (None, "user", "stray")),
        (None, (0, "user", long_text), (5, "bot", "")),
    }


def test_long_conversation_is_one_thread_split_across_partitions(
    spark, as_on_a_cluster
):
    messages_df = create_literal_df(
        spark, [(1, 2 * turn, "user", "again") for turn in range(600)], CHAT_SCHEMA
    )
    formatted_df = format_conversations(messages_df, turns_per_part=20)
    parts = sorted(formatted_df.collect(), key=lambda thread: thread.part)
    assert (
        len({thread.thread_id for thread in parts}) == 1
        and compute_max_partition_fraction(formatted_df) < 0.3
    )
    assert list(map(turns_of, parts)) == [
        tuple(range(start, start + 20, 2)) for start in range(0, 1200, 20)
    ]


def test_skewed_turns_are_spread_across_partitions_without_changing_results(
    spark, as_on_a_cluster
):
    # Synthetic skew: one question duplicated 300 times, with 600 answers in a single turn.
    rows = [(None, 0, "user", "Who is there?")] * 300
    rows += [(None, 1, "bot", f"number {i}") for i in range(600)]
    rows += [(None, 2, "user", "> number 7\nWelcome."), (None, 9, "bot", "Thanks.")]
    rows += [(1, 0, "user", "Hello."), (1, 1, "bot", "Hi.")]
    formatted_df = format_conversations(
        create_literal_df(spark, rows, CHAT_SCHEMA), template="%2$s|", turns_per_part=4
    )
    expected = [
        (None, 0, 0, f"Who is there?|number {i}|") for i in range(600) if i != 7
    ]
    expected += [
        (None, 0, 1, "Who is there?|number 7|Welcome.|"),
        (None, 2, 0, "Thanks.|"),
    ]
    expected += [(1, 0, 0, "Hello.|Hi.|")]
    assert to_multiset(formatted_df.drop("thread_id", "messages")) == to_multiset(
        expected
    )
    assert compute_max_partition_fraction(formatted_df) < 0.3


def test_threads_are_independent_of_part_boundaries(spark):
    rows = [(1, turn, "user", text) for turn, text in enumerate(SAMPLE_MESSAGES)]
    rows += [(2, 510 + turn, "user", text) for turn, text in enumerate(SAMPLE_MESSAGES)]
    small_parts, large_parts = (
        run_format_conversations(spark, rows, turns_per_part=turns)
        for turns in (2, 512)
    )
    assert merge_thread_parts(small_parts) == merge_thread_parts(large_parts)
    assert (510, 513, 516, 517) in [
        turns for turns, _, _ in merge_thread_parts(large_parts).values()
    ]
    assert all(
        turn // 2 == thread.part for thread in small_parts for turn in turns_of(thread)
    )


def test_message_quoted_from_many_parts_is_root_of_each_thread(spark, as_on_a_cluster):
    # Synthetic messages: one question quoted by each of 600 later turns.
    rows = [(None, 0, "user", "Who is there?")]
    rows += [
        (None, turn, "bot", f"> Who is there?\nnumber {turn}") for turn in range(1, 601)
    ]
    formatted_df = format_conversations(
        create_literal_df(spark, rows, CHAT_SCHEMA), template="%2$s|", turns_per_part=4
    )
    expected = [
        ((0, turn), f"Who is there?|number {turn}|", 1) for turn in range(1, 601)
    ]
    assert sorted(merge_thread_parts(formatted_df.collect()).values()) == expected
    assert compute_max_partition_fraction(formatted_df) < 0.3


def test_empty_input_returns_no_rows(spark):
    assert run_format_conversations(spark, []) == []
