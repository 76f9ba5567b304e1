"""Round-trip tests for chat transcript formatting. All turns are synthetic."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit

from permitscape.llm import chat
from tests.helpers import make_df
from tests.llm.corpus import assert_native_plan, prose

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def parse_transcripts(transcripts_df):
    """Map each conversation ID to its turns and trained texts, concatenated across parts."""
    parsed_df = transcripts_df.orderBy(asc_nulls_last("part")).select(
        "conv_id",
        chat.parse_turns(col("formatted")),
        chat.extract_trained_texts(col("formatted"), col("loss_spans")),
    )
    conversations = {}
    for conv_id, turns, trained_texts in parsed_df.collect():
        all_turns, all_trained_texts = conversations.setdefault(conv_id, ([], []))
        all_turns += map(tuple, turns)
        all_trained_texts += trained_texts
    return conversations


def test_merges_consecutive_same_role_turns_into_one_block(spark):
    rows = [
        (7, 3, "assistant", "c"),
        (7, 0, "user", "a\\<|b"),
        (7, 2, "assistant", "😀!"),
    ]
    transcripts_df = chat.format_conversations(make_df(spark, TURNS_SCHEMA, rows))
    assert_native_plan(transcripts_df)
    [(_, part, formatted, spans)] = transcripts_df.collect()
    assert formatted == (
        "<|im_start|>user\na\\<\\|b<|im_end|>\n<|im_start|>assistant\n😀!<|im_sep|>c<|im_end|>\n"
    )
    assert (part, [formatted[start:end] for start, end in spans]) == (0, ["😀!", "c"])


@pytest.mark.parametrize("turns_per_part", [1024, 3, None])
def test_random_turns_round_trip_exactly(spark, turns_per_part):
    rng = random.Random(0)
    fragments = [
        chat.BLOCK_START,
        chat.BLOCK_END,
        chat.TURN_SEPARATOR,
        *"<<||\\\\>\n $é😀",
        "assistant\n",
    ]
    roles = ["user", "assistant", "assistant", "to ol+%\n<|im_end|>\n", ""]
    conversations = {
        conv_id: [
            (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randrange(8))))
            for _ in range(rng.randint(1, 10))
        ]
        for conv_id in range(200)
    }
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    transcripts_df = chat.format_conversations(
        make_df(spark, TURNS_SCHEMA, rows), turns_per_part=turns_per_part
    )
    assert parse_transcripts(transcripts_df) == {
        conv_id: (turns, [text for role, text in turns if role == "assistant"])
        for conv_id, turns in conversations.items()
    }


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = prose(0, 50_000)
    rows = [
        (1, None, "user", "unnumbered"),
        (1, 5, "user", "b"),
        (1, 5, "user", "a"),
        (1, 5, "user", "a"),
        (1, -2, None, "nobody"),
        (1, 9, "assistant", None),
        (None, 0, "assistant", long_text),
    ]
    conflicting_columns = {
        name: lit("mine") for name in ("id", "part", "turns", "pieces", "formatted")
    }
    user_turns = [("user", text) for text in "aab"]
    turns_df = make_df(spark, TURNS_SCHEMA, rows).withColumns(conflicting_columns)
    assert parse_transcripts(chat.format_conversations(turns_df)) == {
        1: (
            [("", "nobody"), *user_turns, ("assistant", ""), ("user", "unnumbered")],
            [""],
        ),
        None: ([("assistant", long_text)], [long_text]),
    }


def test_splits_long_conversation_into_bounded_parts(spark):
    turns_df = make_df(spark, TURNS_SCHEMA, [(0, i, "user", "x") for i in range(5_000)])
    sizes_df = chat.format_conversations(turns_df).select(
        F.size(chat.parse_turns(col("formatted")))
    )
    assert sorted(size for (size,) in sizes_df.collect()) == [
        904,
        1024,
        1024,
        1024,
        1024,
    ]


def test_empty_input_returns_no_transcripts(spark):
    assert chat.format_conversations(make_df(spark, TURNS_SCHEMA, [])).collect() == []
