"""Format conversations as training windows that fit a token budget.

Each turn is rendered as ``<turn>role<text>text</turn>`` followed by a newline. Within a role or text,
backslashes are doubled and control strings get a backslash after the ``<``, which prevents turn injection.

Window boundaries are chosen from prefix sums of per-turn token counts. Every window starts with the system
turn and repeats some recent history. The loss mask covers only the first occurrence of each assistant text.
"""

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, asc_nulls_last, col, floor, isnotnull, lit

from chargetide.frames import deal_out
from chargetide.llm.batches import (
    MIB,
    Batches,
    iter_column_batches,
    map_batches,
    slice_by_bytes,
    map_sorted_groups,
)
from chargetide.llm.tokens import TokenEncoder, read_vocabulary
from chargetide.llm.words import valid_text
from chargetide.operators.skew import (
    route_by_group_size,
    find_skewed_groups,
    with_running_total,
)
from chargetide.sources.storage import materialize

TURN_START, TEXT_START, TURN_END = CONTROL_STRINGS = ("<turn>", "<text>", "</turn>")
SYSTEM, ASSISTANT = "system", "assistant"

_TURN_PATTERN = re.compile(f"{TURN_START}(.*?){TEXT_START}(.*?){TURN_END}\n", re.DOTALL)
_ENCODE_BATCH_BYTES = 8 * MIB

_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_WINDOW_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("first_turn", pa.int64()),
        ("repeated_turns", pa.int32()),
        ("new_turns", pa.int32()),
    ]
    + [
        ("n_tokens", pa.int64()),
        ("over_budget", pa.bool_()),
        ("text", pa.string()),
        ("loss_spans", pa.list_(_SPAN_TYPE)),
    ]
)
_DIGEST_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("n_turns", pa.int64()),
        ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()),
    ]
    + [
        ("loss_sha256", pa.string()),
        ("formatted_chars", pa.int64()),
        ("n_windows", pa.int64()),
    ]
)


@dataclass(frozen=True)
class TokenBudget:
    """Limits on the tokens per window and on the repeated history within it.

    A new window also starts every ``section_turns`` turns, so that very long conversations can be split across tasks.
    """

    max_tokens: int = 1024
    history_tokens: int = 256
    history_turns: int = 4
    section_turns: int = 1024

    def __post_init__(self) -> None:
        if not (
            0 <= self.history_tokens < self.max_tokens
            and 0 <= self.history_turns < self.section_turns
        ):
            raise ValueError(
                "Expected 0 <= history_tokens < max_tokens and 0 <= history_turns < section_turns"
            )


class _Turn(NamedTuple):
    conv_id: int
    section: int
    position: int | None
    role: str
    rendered: str
    tokens: int


def format_conversations(
    turns: DataFrame,
    budget: TokenBudget = TokenBudget(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per training window.

    A window's ``text`` contains ``repeated_turns`` context turns followed by ``new_turns`` new ones, which
    start at zero-based position ``first_turn`` in the conversation. ``loss_spans`` are the half-open code point
    ranges of ``text`` to train on. Only a conversation's first turn can be its system turn.

    Turns are never truncated: one that does not fit alongside the system turn gets its own window, flagged
    ``over_budget``. A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows count as separate turns. Rows with a null ``conv_id`` are dropped. Extra
    columns are ignored, and empty input returns an empty result.
    """
    vocabulary = read_vocabulary(tokenizer_path)
    valid_df = turns.filter(isnotnull("conv_id"))
    normalized_df = valid_df.select(
        col("conv_id").cast("long"), "turn", valid_text("role"), valid_text("text")
    )
    sectioned_df = route_by_group_size(
        normalized_df,
        find_skewed_groups(normalized_df, ["conv_id"]),
        lambda regular_df: regular_df.withColumns(
            {"section": lit(0).cast("long"), "position": lit(None).cast("long")}
        ),
        lambda skewed_df: _split_into_sections(skewed_df, budget),
    )
    sorted_df = deal_out(sectioned_df, ["conv_id", "section"]).sortWithinPartitions(
        "conv_id", "section", "position", *_turn_sort_order()
    )

    def format_partition(batches: Batches) -> Iterator[list]:
        groups = groupby(
            _render_turns(batches, TokenEncoder(vocabulary)),
            attrgetter("conv_id", "section"),
        )
        return iter_column_batches(
            window
            for _, group_turns in groups
            for window in _build_windows(group_turns, budget)
        )

    return map_batches(
        sorted_df.select("conv_id", "section", "position", "role", "text"),
        format_partition,
        _WINDOW_SCHEMA,
    )


def compute_conversation_digests(windows: DataFrame) -> DataFrame:
    """Compute checksums from the output of :func:`format_conversations` to verify that no content was lost or added.

    Returns one row per ``conv_id`` with ``n_turns`` and a SHA-256 over each turn's role and text (both
    newline-terminated); ``loss_chars`` and a SHA-256 over the unescaped text in the loss spans; ``formatted_chars``;
    and ``n_windows``. Repeated turns count once. Extra columns are ignored, and empty input returns an empty result.
    """
    projected_df = windows.select(
        "conv_id", "first_turn", "repeated_turns", "text", "loss_spans"
    )
    return map_sorted_groups(
        projected_df, "conv_id", ["first_turn"], _digest_conversation, _DIGEST_SCHEMA
    )


def escape(text: str) -> str:
    """Escape backslashes and control strings. Reversed by :func:`unescape`."""
    text = text.replace("\\", "\\\\")
    for control in CONTROL_STRINGS:
        text = text.replace(control, f"<\\{control[1:]}")
    return text


def unescape(text: str) -> str:
    """Restore a role or text escaped by :func:`escape`."""
    return re.sub(r"\\(.)", r"\1", text)


def parse_window(text: str) -> list[tuple[str, str]]:
    """Parse a window into one ``(role, text)`` pair per turn."""
    return [
        (unescape(role), unescape(content))
        for role, content in _TURN_PATTERN.findall(text)
    ]


def _digest_conversation(conv_id: int, windows: Iterator[dict]) -> Iterator[tuple]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_windows = 0
    for window in windows:
        for role, text in parse_window(window["text"])[window["repeated_turns"] :]:
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in window["loss_spans"]:
            target = unescape(window["text"][span["start"] : span["end"]])
            loss_hash.update(target.encode())
            loss_chars += len(target)
        formatted_chars += len(window["text"])
        n_windows += 1
    yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars, n_windows


def _turn_sort_order() -> list[Column]:
    return [asc_nulls_last("turn"), asc("role"), asc("text")]


def _split_into_sections(turns: DataFrame, budget: TokenBudget) -> DataFrame:
    """Assign turns to sections by position, copying the system turn and the previous section's last turns into each."""
    ranked_df = with_running_total(
        turns, ["conv_id"], _turn_sort_order(), lit(1), "position", crowded=lit(True)
    )
    position = col("position")
    section_size = budget.section_turns
    numbered_df = materialize(
        ranked_df.withColumn("position", position - 1).withColumn(
            "section", floor(position / section_size)
        )
    )
    later_sections_df = numbered_df.filter(
        (position % section_size == 0) & (position > 0)
    ).select("conv_id", "section")
    system_df = (
        numbered_df.filter((position == 0) & (col("role") == SYSTEM))
        .drop("section")
        .join(later_sections_df, "conv_id")
    )
    history_df = numbered_df.filter(
        position % section_size >= section_size - budget.history_turns
    ).withColumn("section", col("section") + 1)
    return numbered_df.unionByName(system_df).unionByName(history_df)


def _render_turns(batches: Batches, encoder: TokenEncoder) -> Iterator[_Turn]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], _ENCODE_BATCH_BYTES):
            *keys, roles, texts = (
                column.to_pylist() for column in batch[row_slice].columns
            )
            rendered = [
                f"{TURN_START}{escape(role)}{TEXT_START}{escape(text)}{TURN_END}\n"
                for role, text in zip(roles, texts)
            ]
            token_counts = (
                encoder.encode(pa.array(rendered, pa.large_string()))
                .value_lengths()
                .to_pylist()
            )
            yield from map(_Turn, *keys, roles, rendered, token_counts)


def _build_windows(turns: Iterable[_Turn], budget: TokenBudget) -> Iterator[tuple]:
    """Yield the windows for a full conversation, or for a single section preceded by its context turns."""
    numbered_turns = (
        turn if turn.position is not None else turn._replace(position=i)
        for i, turn in enumerate(turns)
    )
    system, history = [], []
    for section, section_turns in groupby(
        numbered_turns, lambda turn: turn.position // budget.section_turns
    ):
        section_turns = list(section_turns)
        is_context = section < section_turns[0].section
        if section_turns[0].position == 0 and section_turns[0].role == SYSTEM:
            system = section_turns[:1]
            section_turns = section_turns[1:]
        if not is_context:
            yield from _build_section_windows(system, history, section_turns, budget)
        history = section_turns[max(len(section_turns) - budget.history_turns, 0) :]


def _build_section_windows(
    system: list[_Turn],
    history: list[_Turn],
    section_turns: list[_Turn],
    budget: TokenBudget,
) -> Iterator[tuple]:
    turns = history + section_turns
    start = len(history)
    prefix_sums = list(accumulate((turn.tokens for turn in turns), initial=0))
    available_tokens = budget.max_tokens - sum(turn.tokens for turn in system)
    if not section_turns:
        yield _build_window_row([], system, budget)
    while start < len(turns):
        history_budget = max(
            min(budget.history_tokens, available_tokens - turns[start].tokens), 0
        )
        history_start = max(
            bisect_left(prefix_sums, prefix_sums[start] - history_budget),
            start - budget.history_turns,
        )
        end = max(
            bisect_right(prefix_sums, prefix_sums[history_start] + available_tokens)
            - 1,
            start + 1,
        )
        if turns[start].position == len(system) < budget.section_turns:
            yield _build_window_row([], system + turns[start:end], budget)
        else:
            yield _build_window_row(
                system + turns[history_start:start], turns[start:end], budget
            )
        start = end


def _build_window_row(
    repeated: list[_Turn], new: list[_Turn], budget: TokenBudget
) -> tuple:
    offsets = accumulate(
        (len(turn.rendered) for turn in new),
        initial=sum(len(turn.rendered) for turn in repeated),
    )
    prefix_len = len(TURN_START + ASSISTANT + TEXT_START)
    suffix_len = len(TURN_END) + 1
    loss_spans = [
        (offset + prefix_len, offset + len(turn.rendered) - suffix_len)
        for turn, offset in zip(new, offsets)
        if turn.role == ASSISTANT
    ]
    n_tokens = sum(turn.tokens for turn in repeated + new)
    text = "".join(turn.rendered for turn in repeated + new)
    return (
        new[0].conv_id,
        new[0].position,
        len(repeated),
        len(new),
        n_tokens,
        n_tokens > budget.max_tokens,
        text,
        loss_spans,
    )
