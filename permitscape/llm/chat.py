"""Format and parse chat transcripts with a loss mask, using only native Spark expressions.

A transcript is a series of blocks, one per run of consecutive turns with the same role::

    <|im_start|>user
    first text<|im_sep|>second text<|im_end|>

Every marker begins with ``<|``. Text is escaped by inserting a backslash after any ``<`` that is
followed by zero or more backslashes and a ``|``. This prevents marker injection, is reversible,
and leaves all other text unchanged. Roles are percent-encoded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    get,
    greatest,
    isnull,
    length,
    lit,
    regexp_replace,
    sort_array,
    struct,
    substr,
    transform,
    url_decode,
    url_encode,
    when,
    zip_with,
)

from permitscape.functions.arrays import let, running
from permitscape.llm.columns import extract_spans, sanitize_text

BLOCK_START = "<|im_start|>"
TURN_SEPARATOR = "<|im_sep|>"
BLOCK_END = "<|im_end|>\n"
TURNS_PER_PART = 1024


def escape(text: Column) -> Column:
    """Escape anything in ``text`` that could be parsed as a marker."""
    return regexp_replace(text, r"<(?=\\*\|)", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse ``escape``."""
    return regexp_replace(text, r"<\\(?=\\*\|)", "<")


def format_conversations(
    turns: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int | None = TURNS_PER_PART,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Format a table of turns as transcripts.

    Returns ``id_col``, ``part``, ``formatted`` and ``loss_spans``. ``loss_spans`` holds the
    (start, end) code point offsets of each text whose role is in ``trained_roles``.

    Part p starts at turn number p * ``turns_per_part``, so a typical conversation is one row and
    a very long one is split across rows and tasks. Each part is a valid transcript, and
    concatenating the parts in order gives the full transcript. With ``None``, every conversation
    has a single part, numbered 0.

    Turns are ordered by number, then role and text. Turns with a null number sort last, in a null
    part if splitting is enabled. Duplicate rows become repeated turns, a null role or text is
    treated as empty, and rows with a null id form one conversation. Other columns are ignored,
    and empty input yields no transcripts.
    """
    if turns_per_part is not None and turns_per_part < 1:
        raise ValueError("turns_per_part must be at least 1")
    turn = struct(
        isnull(turn_col).alias("unnumbered"),
        col(turn_col).alias("number"),
        sanitize_text(role_col).alias("role"),
        sanitize_text(text_col).alias("text"),
    )
    part = floor(col(turn_col) / turns_per_part if turns_per_part else lit(0))
    grouped_df = (
        turns.select(col(id_col).alias("id"), part.alias("part"), turn.alias("turn"))
        .groupBy("id", "part")
        .agg(sort_array(collect_list("turn")).alias("turns"))
    )
    blocks = _merge_consecutive_turns(col("turns"))
    segments = flatten(
        transform(blocks, lambda block: _block_segments(block, trained_roles))
    )
    return grouped_df.select("id", "part", segments.alias("pieces")).select(
        col("id").alias(id_col),
        "part",
        array_join(col("pieces.text"), "").alias("formatted"),
        _loss_spans(col("pieces")).alias("loss_spans"),
    )


def _merge_consecutive_turns(turns: Column) -> Column:
    """Aggregate sorted turns into (role, texts) blocks, one per run of the same role.

    A running maximum propagates each run's start index to its last turn, where the texts are
    collected. Appending each turn to an accumulator array would be quadratic in the turn count.
    """

    def role_changes_at(position: Column) -> Column:
        return ~get(turns, position)["role"].eqNullSafe(
            get(turns, position - 1)["role"]
        )

    def build_block(first: Column, last: Column) -> Column:
        texts = transform(F.slice(turns, first + 1, last - first + 1)["text"], escape)
        merged = struct(get(turns, last)["role"].alias("role"), texts.alias("texts"))
        return when(role_changes_at(last + 1), merged)

    starts = transform(turns, lambda _, i: when(role_changes_at(i), i).otherwise(0))
    return array_compact(transform(running(starts, greatest), build_block))


def _block_segments(block: Column, trained_roles: Sequence[str]) -> Column:
    """Render a block as (text, trained) segments that alternate between markers and texts."""

    def build_segment(text: Column, trained: Column) -> Column:
        return struct(text.alias("text"), trained.alias("trained"))

    header = concat(lit(BLOCK_START), url_encode(block["role"]), lit("\n"))
    body = transform(
        block["texts"],
        lambda text, i: array(
            build_segment(when(i == 0, header).otherwise(TURN_SEPARATOR), lit(False)),
            build_segment(text, block["role"].isin(list(trained_roles))),
        ),
    )
    return concat(flatten(body), array(build_segment(lit(BLOCK_END), lit(False))))


def _loss_spans(segments: Column) -> Column:
    def build_span(segment: Column, end: Column) -> Column:
        start = end - length(segment["text"])
        return when(segment["trained"], struct(start.alias("start"), end.alias("end")))

    ends = running(transform(segments, lambda segment: length(segment["text"])))
    return array_compact(zip_with(segments, ends, build_span))


def parse_turns(formatted: Column) -> Column:
    """Parse a transcript back into its original (role, text) turns."""

    def split(text: Column, marker: str, limit: int = -1) -> Column:
        return F.split(text, rf"\Q{marker}\E", limit)

    def parse_block(header_and_body: Column) -> Column:
        role = url_decode(substr(header_and_body[0], lit(len(BLOCK_START) + 1)))
        return transform(
            split(header_and_body[1], TURN_SEPARATOR),
            lambda text: struct(role.alias("role"), unescape(text).alias("text")),
        )

    blocks = array_remove(split(formatted, BLOCK_END), "")
    return flatten(
        transform(blocks, lambda block: let(split(block, "\n", 2), parse_block))
    )


def extract_trained_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract and unescape the texts covered by a transcript's loss mask."""
    return transform(extract_spans(formatted, loss_spans), unescape)
