"""Format conversations as training windows that fit a token budget.

A turn is rendered as ``<turn role="user">text</turn>`` followed by a newline. ``&``, ``<`` and
``>`` are XML-escaped, so message text cannot open or close a turn, and the escaping is reversible.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, groupby
from operator import itemgetter
from typing import NamedTuple
from xml.sax.saxutils import escape, unescape

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from parkpulse.llm.batches import rows_to_batches, iter_rows
from parkpulse.llm.workspace import persist_table
from parkpulse.operators.joins import skew_aware_join

SYSTEM, ASSISTANT = "system", "assistant"
TURN_CLOSING_TAG = "</turn>\n"
TURN_RE = re.compile(r'<turn(?: role="([^"]*)")?>([^<]*)</turn>\n')

WINDOW_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("first_turn", pa.int64()),
        ("n_repeated", pa.int32()),
        ("n_tokens", pa.int64()),
        ("text", pa.string()),
        (
            "loss_spans",
            pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])),
        ),
    ]
)


@dataclass(frozen=True)
class WindowBudget:
    """Limits on a window's size and on the history it may repeat as context.

    Conversations are packed in sections of ``section_turns`` turns, so very long ones are spread
    across tasks. Each section starts a new window, which includes history like any other window.
    """

    max_tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 384
    section_turns: int = 1024

    def __post_init__(self) -> None:
        if self.max_tokens < 1 or not 0 <= self.history_turns < self.section_turns - 1:
            raise ValueError(
                "a window needs room, and a history must be shorter than a section"
            )


class Turn(NamedTuple):
    """A rendered turn with its zero-based position in the conversation."""

    place: int
    role: str | None
    written: str
    tokens: int


def format_conversations(
    turns_df: DataFrame,
    count_tokens: Callable[[str], int],
    budget: WindowBudget = WindowBudget(),
) -> DataFrame:
    """Pack ``turns_df`` (``conv_id, turn, role, text``) into windows of whole turns.

    A leading system turn is repeated at the start of every window. It is followed by as many
    preceding turns as the history budget allows, then as many new turns as fit. Each turn is new in
    exactly one window, and only new assistant text contributes to the loss. ``count_tokens``
    returns the token count of one rendered turn.

    Returns one row per window: ``conv_id``, ``first_turn`` (the position of the first new turn),
    ``n_repeated`` (the number of context turns before it), ``n_tokens``, ``text``, ``loss_spans``
    (end-exclusive code point offsets) and ``over_budget``. The last flags a turn too long for any
    window, which gets its own window and is not truncated. Unless a conversation is long enough to
    be ``sectioned``, its windows are contiguous and ordered within one partition, so consumers need
    no second shuffle to group them.

    Turns are ordered by ``turn``, then role and text, nulls last; duplicate rows are separate
    turns. Null text is treated as empty, a null role omits the role attribute, and rows with a null
    ``conv_id`` form one conversation. Empty input produces empty output.
    """
    keyed_df = turns_df.select(
        coalesce(col("conv_id").cast("string"), lit("")).alias("key"),
        col("conv_id").cast("long"),
        "turn",
        "role",
        "text",
    )
    long_convs_df = persist_table(
        keyed_df.groupBy("key").count().where(col("count") > budget.section_turns)
    )
    window_spec = Window.partitionBy("key").orderBy(*_turn_order())
    unsectioned_df = skew_aware_join(
        keyed_df, long_convs_df, ["key"], "left_anti"
    ).withColumns({"place": row_number().over(window_spec) - 1, "section": lit(0)})

    def pack_windows(df: DataFrame, sectioned: bool) -> DataFrame:
        return (
            df.sortWithinPartitions("key", "section", "place")
            .select("conv_id", "section", "place", "role", "text")
            .mapInArrow(
                partial(_pack_sections, count_tokens, budget),
                from_arrow_schema(WINDOW_SCHEMA),
            )
            .withColumn("sectioned", lit(sectioned))
        )

    windows_df = pack_windows(unsectioned_df, sectioned=False)
    if not long_convs_df.isEmpty():
        sections_df = _split_into_sections(
            skew_aware_join(keyed_df, long_convs_df, ["key"]), budget
        )
        windows_df = windows_df.union(pack_windows(sections_df, sectioned=True))
    return windows_df.withColumn("over_budget", col("n_tokens") > budget.max_tokens)


def render_turn(role: str | None, text: str | None) -> str:
    """Render one turn with the chat template."""
    role_attr = (
        "" if role is None else ' role="{}"'.format(escape(role, {'"': "&quot;"}))
    )
    return f"<turn{role_attr}>{escape(text or '')}{TURN_CLOSING_TAG}"


def parse_turns(window: str) -> list[tuple[str | None, str]]:
    """Return the role and unescaped text of each turn in a window."""
    escaped_turns = (match.groups() for match in TURN_RE.finditer(window))
    return [
        (role and unescape(role, {"&quot;": '"'}), unescape(text))
        for role, text in escaped_turns
    ]


def extract_targets(window: str, loss_spans: Sequence[dict]) -> list[str]:
    """Return the unescaped text of each loss span in a window."""
    return [unescape(window[span["start"] : span["end"]]) for span in loss_spans]


def _turn_order() -> list:
    return [asc_nulls_last(name) for name in ("turn", "role", "text")]


def _split_into_sections(turns_df: DataFrame, budget: WindowBudget) -> DataFrame:
    """Split long conversations into sections, replicating the turns each may need as context.

    Turns are numbered within sorted range partitions, then offset by the cumulative partition
    counts to get their positions in the conversation.
    """
    partitioned_df = persist_table(
        turns_df.repartitionByRange("key", *_turn_order())
        .sortWithinPartitions("key", *_turn_order())
        .withColumns(
            {"range": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy("key").orderBy("range")
    ) - col("size")
    offsets_df = persist_table(
        partitioned_df.groupBy("key", "range")
        .agg(count("*").alias("size"), F.min("serial").alias("first"))
        .select("key", "range", (preceding_count - col("first")).alias("shift"))
    )
    position = col("place")
    section_size = budget.section_turns
    is_system_prompt = (position == 0) & (col("role") == SYSTEM)
    last_use = when(is_system_prompt, col("count")).otherwise(
        position + budget.history_turns
    )
    section_ids = sequence(
        floor(position / section_size),
        floor(least(last_use, col("count") - 1) / section_size),
    )
    return (
        skew_aware_join(partitioned_df, offsets_df, ["key", "range"])
        .withColumn("place", col("serial") + col("shift"))
        .withColumn("section", explode(section_ids))
        .repartition("key", "section")
    )


def _pack_sections(
    count_tokens: Callable[[str], int],
    budget: WindowBudget,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def build_turn(position: int, role: str | None, text: str | None) -> Turn:
        rendered = render_turn(role, text)
        return Turn(position, role, rendered, count_tokens(rendered))

    windows = (
        (conv_id, *window)
        for (conv_id, section), rows in groupby(iter_rows(batches), itemgetter(0, 1))
        for window in _split_into_windows(
            [build_turn(*row[2:]) for row in rows], section, budget
        )
    )
    return rows_to_batches(windows, WINDOW_SCHEMA)


def _split_into_windows(
    turns: list[Turn], section: int, budget: WindowBudget
) -> Iterator[tuple]:
    """Split a section into windows by binary search over the prefix sums of its token counts."""
    system_turns = turns[:1] if turns[0][:2] == (0, SYSTEM) else []
    body = turns[len(system_turns) :]
    if not body:
        yield _build_window([], system_turns)
    available_tokens = budget.max_tokens - sum(turn.tokens for turn in system_turns)
    prefix_sums = list(accumulate((turn.tokens for turn in body), initial=0))
    start = sum(turn.place < section * budget.section_turns for turn in body)
    while start < len(body):
        min_offset = max(
            prefix_sums[start] - budget.history_tokens,
            prefix_sums[start + 1] - available_tokens,
        )
        history_start = min(
            max(bisect_left(prefix_sums, min_offset), start - budget.history_turns),
            start,
        )
        stop = max(
            bisect_right(prefix_sums, prefix_sums[history_start] + available_tokens)
            - 1,
            start + 1,
        )
        if section == start == 0:
            yield _build_window([], system_turns + body[:stop])
        else:
            yield _build_window(
                system_turns + body[history_start:start], body[start:stop]
            )
        start = stop


def _build_window(context_turns: list[Turn], new_turns: list[Turn]) -> tuple:
    loss_spans = []
    end = sum(len(turn.written) for turn in context_turns)
    for turn in new_turns:
        start, end = end, end + len(turn.written)
        if turn.role == ASSISTANT:
            loss_spans.append(
                (start + turn.written.index(">") + 1, end - len(TURN_CLOSING_TAG))
            )
    turns = context_turns + new_turns
    text = "".join(turn.written for turn in turns)
    return (
        new_turns[0].place,
        len(context_turns),
        sum(turn.tokens for turn in turns),
        text,
        loss_spans,
    )
