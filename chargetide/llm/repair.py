"""Repair conversations so that an optional system turn is followed by pairs of user and assistant turns.

Spark detects faulty turns and encodes each conversation as a compact role pattern, its *shape*. Only the
shape is sent to the aligner in :mod:`chargetide.llm.alignment`, and Spark applies the returned edits.

Long conversations are split into sections, which are aligned in parallel for every possible start and
end state. Dynamic programming then selects among those alignments using only their costs and audit
strings, which gives the same repair as aligning the whole conversation at once.
"""

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import pairwise, product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    arrow_udf,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    floor,
    get,
    isnotnull,
    left,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    replace,
    right,
    row_number,
    rtrim,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from chargetide.frames import deal_out
from chargetide.llm import alignment
from chargetide.llm.alignment import (
    COMPLETE,
    DELETE,
    INSERT,
    KEEP,
    START_STATE,
    STATES,
    cheapest_repair,
)
from chargetide.llm.batches import map_sorted_groups
from chargetide.llm.tables import skew_aware_join
from chargetide.llm.words import WHITE_SPACE, valid_text
from chargetide.operators.skew import with_running_total
from chargetide.sources.storage import materialize, scratch

BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")

_VALID_ROLE_TRANSITIONS = {("s", "u"), ("u", "a"), ("a", "u")}
_ALIGNMENT_CACHE_SIZE = 100_000
_MAX_LONG = 2**63 - 1

_REPAIR_TYPE = pa.struct(
    [("cost", pa.int64()), ("audit", pa.string()), ("target", pa.string())]
)
_TRANSITIONS_TYPE = pa.list_(pa.struct([("state", pa.string()), *_REPAIR_TYPE]))
_SECTION_FIELDS = [("conv_id", pa.int64()), ("section", pa.int64())]
_BEST_TRANSITIONS_SCHEMA = pa.schema([*_SECTION_FIELDS, ("ways", _TRANSITIONS_TYPE)])
_SELECTED_REPAIR_SCHEMA = pa.schema(
    [*_SECTION_FIELDS, ("first_turn", pa.int64()), ("repair", _REPAIR_TYPE)]
)
_REPORT_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("conv_id", "gaps", *FAULTS, "illegal", "cost")]
    + [("audit", pa.string()), ("repaired_sha256", pa.string())]
)


def repair_conversations(turns: DataFrame, section_turns: int = 64) -> DataFrame:
    """Repair conversations (``conv_id``, ``turn``, ``role``, ``text``) with minimum-cost edits.

    Each turn gets the first fault that applies: ``blank``, ``duplicate`` (same role and text as an earlier turn) or
    ``truncated`` (does not end in ``.``, ``!`` or ``?``). The edit costs are Keep 0, Rerole (to user or
    assistant) 2, Insert (an empty turn) 2 and Delete 3. Blank and duplicate turns must be deleted, and
    retaining a truncated turn adds 1. Roles are compared by their first letter.

    The result has one row per ``conv_id`` and ``section`` of ``section_turns`` turns, so one for most conversations.
    Each row holds the input ``turns`` with their faults, the ``audit`` string (one initial per edit), the ``cost``,
    the ``repaired`` turns, and their offset in the repaired conversation as ``first_turn``.

    Cost ties go to the lexicographically smallest audit. Null turn numbers sort first, equal ones are
    ordered by role and text, and repeated rows count as duplicates. A null role or text is treated as empty, and
    texts are never truncated. Rows with a null ``conv_id`` are dropped. Other columns are ignored, and empty
    input gives empty output.
    """
    if section_turns < 1:
        raise ValueError("Expected section_turns >= 1")
    key_cols = (col(name).cast("long") for name in ("conv_id", "turn"))
    valid_turns = turns.where(isnotnull("conv_id")).select(
        *key_cols, valid_text("role"), valid_text("text")
    )
    turn_counts = valid_turns.groupBy("conv_id").agg(
        count("*").alias("n_turns"), count("*").alias("weight")
    )
    long_conversations = materialize(turn_counts.where(col("n_turns") > section_turns))
    if long_conversations.isEmpty():
        return _apply_edits(_align_whole_conversations(valid_turns))
    joined = skew_aware_join(valid_turns, long_conversations, ["conv_id"], "left")
    is_long = isnotnull("n_turns")
    aligned = _align_whole_conversations(joined.where(~is_long)), _align_in_sections(
        joined.where(is_long), section_turns
    )
    return _apply_edits(DataFrame.unionByName(*aligned))


def explode_repaired_turns(sections: DataFrame) -> DataFrame:
    """Explode the output of :func:`repair_conversations` to one row per turn, numbered consecutively from 0."""
    turns = sections.select(
        "conv_id", "first_turn", posexplode("repaired").alias("place", "said")
    )
    return turns.select(
        "conv_id", (col("first_turn") + col("place")).alias("turn"), "said.*"
    )


def build_repair_report(
    sections: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Aggregate the output of :func:`repair_conversations` to one row per conversation.

    Each row has counts of ``gaps`` (turn numbers missing between the first and last), of turns with each fault
    and of ``illegal`` role transitions, plus the ``cost``, the ``audit`` and the SHA-256 of the repaired turns
    as ``role:text`` lines. A ``conv_id`` listed in ``expected`` that has no turns gets zeros and empty strings.
    """
    turn_numbers = array_distinct(array_compact("turns.turn")).alias("numbers")
    initials = array_join(transform("turns.role", _role_initial), "").alias("initials")
    lines = transform(
        "repaired", lambda turn: concat_ws(":", turn["role"], turn["text"])
    )
    transcript = array_join(lines, "\n").cast("binary").alias("said")
    summaries = sections.select(
        "conv_id",
        "section",
        "cost",
        "audit",
        "turns.fault",
        turn_numbers,
        initials,
        transcript,
    )
    if expected is not None:
        expected_ids = expected.select(col("conv_id").cast("long")).dropna().distinct()
        summaries = summaries.unionByName(expected_ids, allowMissingColumns=True)
    return map_sorted_groups(
        summaries, "conv_id", ["section"], _summarize_conversation, _REPORT_SCHEMA
    )


def _align_whole_conversations(turns: DataFrame) -> DataFrame:
    @arrow_udf(from_arrow_type(_REPAIR_TYPE))
    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_repair = lru_cache(_ALIGNMENT_CACHE_SIZE)(cheapest_repair)
        return (
            pa.array(map(cached_repair, shapes.to_pylist()), _REPAIR_TYPE)
            for shapes in batches
        )

    is_duplicate = (
        row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
        > 1
    )
    sections = _collect_section_turns(
        deal_out(turns, ["conv_id"]).withColumn("is_repeat", is_duplicate)
    )
    section, first_turn = (
        lit(0).cast("long").alias(name) for name in ("section", "first_turn")
    )
    return sections.select(
        "conv_id", section, first_turn, "turns", align(_role_pattern()).alias("repair")
    )


def _align_in_sections(turns: DataFrame, section_turns: int) -> DataFrame:
    @arrow_udf(from_arrow_type(_TRANSITIONS_TYPE))
    def align(shapes: pa.Array, is_first: pa.Array, is_last: pa.Array) -> pa.Array:
        return pa.array(
            map(
                cache(_compute_transitions),
                shapes.to_pylist(),
                is_first.to_pylist(),
                is_last.to_pylist(),
            ),
            _TRANSITIONS_TYPE,
        )

    with scratch(turns.sparkSession) as store:
        # Add a unique id as a tiebreaker so that even identical rows can be spread across tasks.
        digest = sha2(concat(sha2("role", 256), "text"), 256)
        turns = store(
            turns.withColumns({"digest": digest, "copy": monotonically_increasing_id()})
        )
        order_cols = ["turn", "role", "text", "copy"]
        section = col("section")
        numbered = store(
            with_running_total(
                turns, ["conv_id"], order_cols, lit(1), "place", crowded=lit(True)
            )
        )
        first_occurrences = numbered.groupBy("conv_id", "digest").agg(
            F.min("place").alias("first"), count("*").alias("weight")
        )
        flagged = skew_aware_join(
            numbered, store(first_occurrences), ["conv_id", "digest"]
        ).withColumns(
            {
                "is_repeat": col("place") > col("first"),
                "section": floor((col("place") - 1) / section_turns),
            }
        )
        sections = store(
            _collect_section_turns(
                flagged,
                section,
                ((section + 1) * section_turns >= col("n_turns")).alias("is_last"),
            )
        )

        shapes = sections.select(
            "conv_id", "section", "is_last", _role_pattern().alias("shape")
        )
        transitions = deal_out(shapes, ["conv_id", "section"]).withColumn(
            "ways", align("shape", section == 0, "is_last")
        )
        best_transitions = map_sorted_groups(
            store(transitions.select(*_BEST_TRANSITIONS_SCHEMA.names)),
            "conv_id",
            [section.desc()],
            _select_best_transitions,
            _BEST_TRANSITIONS_SCHEMA,
        )
        selected_repairs = map_sorted_groups(
            best_transitions,
            "conv_id",
            [section],
            _trace_best_path,
            _SELECTED_REPAIR_SCHEMA,
        )
        return materialize(
            sections.drop("is_last").join(selected_repairs, ["conv_id", "section"])
        )


def _collect_section_turns(turns: DataFrame, *section_cols: Column) -> DataFrame:
    """Collect each section's ``turns`` into a sorted array, tagging each turn with its fault."""

    def with_fault(turn: Column) -> Column:
        last_char = right(rtrim(turn["text"], lit(WHITE_SPACE)), lit(1))
        fault = (
            when(last_char == "", BLANK)
            .when(turn["is_repeat"], DUPLICATE)
            .when(~last_char.isin(*".!?"), TRUNCATED)
        )
        return turn.withField("fault", fault).dropFields("is_repeat")

    sorted_turns = sort_array(collect_list(struct("turn", "role", "text", "is_repeat")))
    return turns.groupBy("conv_id", *section_cols).agg(
        transform(sorted_turns, with_fault).alias("turns")
    )


def _role_initial(role: Column) -> Column:
    initial = left(role, lit(1))
    return when(initial.isin(*"sua"), initial).otherwise(alignment.OTHER_ROLE)


def _role_pattern() -> Column:
    def encode_turn(turn: Column) -> Column:
        initial = _role_initial(turn["role"])
        forced_delete = when(turn["fault"].isin(BLANK, DUPLICATE), alignment.DOOMED)
        return forced_delete.when(turn["fault"] == TRUNCATED, upper(initial)).otherwise(
            initial
        )

    return array_join(transform("turns", encode_turn), "")


def _apply_edits(sections: DataFrame) -> DataFrame:
    """Apply each section's edits to produce its ``repaired`` turns."""
    audit = col("repair.audit")

    def apply_edit(edit: Column, edit_idx: Column) -> Column:
        source_idx, target_idx = (
            length(replace(left(audit, edit_idx), lit(skipped_edit)))
            for skipped_edit in (INSERT, DELETE)
        )
        turn = get("turns", source_idx)
        is_user = substr("repair.target", target_idx + 1, lit(1)) == "u"
        role = (
            when(edit == KEEP, turn["role"])
            .when(is_user, "user")
            .otherwise("assistant")
        )
        text = when(edit == INSERT, "").otherwise(turn["text"])
        return when(edit != DELETE, struct(role.alias("role"), text.alias("text")))

    repaired = array_compact(transform(split(audit, ""), apply_edit)).alias("repaired")
    return sections.select(
        "conv_id", "section", "turns", audit, "repair.cost", "first_turn", repaired
    )


def _compute_transitions(shape: str, is_first: bool, is_last: bool) -> list[tuple]:
    """Return a section's minimum-cost repair for every feasible pair of start and end states."""
    state_pairs = product(
        START_STATE if is_first else STATES, [COMPLETE] if is_last else STATES
    )
    return [
        (state, *repair)
        for state, end_states in state_pairs
        if (repair := cheapest_repair(shape, state, end_states, is_last))
    ]


def _select_best_transitions(conv_id: int, sections: Iterator[dict]) -> Iterator[tuple]:
    """Run the backward pass: for each section and start state, select the transition with the lowest cost-to-go.

    No audit of a section is a prefix of another, so breaking cost ties by audit gives the smallest overall audit.
    """
    cost_to_go = dict.fromkeys(COMPLETE, 0)
    for section in sections:
        transitions = (
            (transition, cost_to_go.get(_get_end_state(transition)))
            for transition in section["ways"]
        )
        candidates = [
            (transition["cost"] + future_cost, transition["audit"], transition)
            for transition, future_cost in transitions
            if future_cost is not None
        ]
        best_by_state = {
            candidate[2]["state"]: candidate
            for candidate in sorted(
                candidates, key=lambda candidate: candidate[:2], reverse=True
            )
        }
        cost_to_go = {state: cost for state, (cost, *_) in best_by_state.items()}
        yield conv_id, section["section"], [
            transition for *_, transition in best_by_state.values()
        ]


def _trace_best_path(conv_id: int, sections: Iterator[dict]) -> Iterator[tuple]:
    state, turn_offset = START_STATE, 0
    for section in sections:
        (transition,) = (
            candidate for candidate in section["ways"] if candidate["state"] == state
        )
        yield conv_id, section["section"], turn_offset, transition
        state, turn_offset = _get_end_state(transition), turn_offset + len(
            transition["target"]
        )


def _get_end_state(transition: dict) -> str:
    return (transition["state"] + transition["target"])[-1]


def _summarize_conversation(conv_id: int, sections: Iterator[dict]) -> Iterator[tuple]:
    counts = Counter()
    audits = []
    digest = hashlib.sha256()
    turn_numbers, initials, separator = [], "", b""
    for section in (section for section in sections if section["audit"]):
        turn_numbers, initials = (
            turn_numbers[-1:] + section["numbers"],
            initials[-1:] + section["initials"],
        )
        counts["gaps"] += sum(
            max(current - previous - 1, 0)
            for previous, current in pairwise(turn_numbers)
        )
        counts["illegal"] += sum(
            role_pair not in _VALID_ROLE_TRANSITIONS for role_pair in pairwise(initials)
        )
        counts.update(section["fault"], cost=section["cost"])
        audits.append(section["audit"])
        if section["said"]:
            digest.update(separator + section["said"])
            separator = b"\n"
    totals = (
        min(counts[name], _MAX_LONG) for name in ("gaps", *FAULTS, "illegal", "cost")
    )
    yield conv_id, *totals, "".join(audits), digest.hexdigest()
