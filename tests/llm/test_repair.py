"""Tests for conversation repair, checked against an exhaustive edit search. All turns defined here are synthetic."""

import hashlib
import random
import re
from functools import cache
from itertools import pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from chargetide.llm import alignment, jobs, repair
from tests.llm.corpus import generate_text
from tests.support import table, values

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = {"u": "user", "a": "assistant"}


def brute_force_min_cost_edits(turns: list[tuple]) -> tuple[int, str, tuple]:
    """Return the cost, audit string and repaired turns of the minimum-cost valid repair of (role, text, fault) turns."""

    @cache
    def solve_suffix(index: int, prev_state: str) -> tuple | None:
        """Return the best repair of ``turns[index:]``.

        ``prev_state`` summarizes the role initials emitted so far: empty, ``s``, ``u`` or ``ua``.
        """
        candidates = []
        for n_inserted in range(3):
            inserted = tuple(
                (ROLES[initial], "")
                for initial in ("aua" if prev_state == "u" else "uau")[:n_inserted]
            )
            state = (
                {"user": "u", "assistant": "ua"}[inserted[-1][0]]
                if inserted
                else prev_state
            )
            expected_initial = "a" if state == "u" else "u"
            if index == len(turns):
                candidates += [(2 * n_inserted, "I" * n_inserted, inserted)] * (
                    state in ("", "ua")
                )
                continue
            role, text, fault = turns[index]
            transitions = [(3, "D", (), state)]
            advanced_state = {"u": "u", "a": "ua"}[expected_initial]
            if fault not in ("blank", "duplicate"):
                penalty = fault == "truncated"
                transitions += [
                    (
                        2 + penalty,
                        "R",
                        ((ROLES[expected_initial], text),),
                        advanced_state,
                    )
                ]
                transitions += [(penalty, "K", ((role, text),), advanced_state)] * (
                    role[:1] == expected_initial
                )
                transitions += [(penalty, "K", ((role, text),), "s")] * (
                    role[:1] == "s" and not state
                )
            for cost, edit, emitted, next_state in transitions:
                suffix = solve_suffix(index + 1, next_state)
                candidates.append(
                    (
                        2 * n_inserted + cost + suffix[0],
                        "I" * n_inserted + edit + suffix[1],
                        inserted + emitted + suffix[2],
                    )
                )
        return min(candidates)

    for index in range(len(turns), 0, -1):
        solve_suffix(index, "")
    return solve_suffix(0, "")


def report_by_hand(rows: list[tuple]) -> tuple:
    """Compute the expected repair report for one conversation from its (turn, role, text) rows."""
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    turns = []
    for index, (_, role, text) in enumerate(rows):
        last_char = text.strip(" \t\n\v\f\r")[-1:]
        is_duplicate = any(row[1:] == (role, text) for row in rows[:index])
        fault = (
            "blank"
            if not last_char
            else (
                "duplicate"
                if is_duplicate
                else None if last_char in ".!?" else "truncated"
            )
        )
        turns.append((role, text, fault))
    turn_numbers = {turn for turn, *_ in rows} - {None}
    n_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    fault_counts = (
        [fault for *_, fault in turns].count(fault)
        for fault in ("blank", "duplicate", "truncated")
    )
    n_illegal = sum(
        a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
    )
    cost, audit, repaired_turns = brute_force_min_cost_edits(turns)
    assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in repaired_turns))
    transcript = "\n".join(f"{role}:{text}" for role, text in repaired_turns)
    return (
        n_gaps,
        *fault_counts,
        n_illegal,
        cost,
        audit,
        hashlib.sha256(transcript.encode()).hexdigest(),
    )


def make_turns(pattern: str) -> list[tuple]:
    return [
        (
            symbol.lower(),
            "",
            "blank" if symbol == "-" else "truncated" * symbol.isupper(),
        )
        for symbol in pattern
    ]


def random_conversation(rng: random.Random, length: int) -> list[tuple]:
    noise_rate = rng.choice([0, 0.1, 0.3, 1])
    rows = []
    for turn, role in enumerate(
        (["system"] * rng.randint(0, 1) + ["user", "assistant"] * length)[:length]
    ):
        noisy_values = (
            [None, turn + 2],
            ["user", "assistant", "system", "tool", ""],
            ["", " \n", "again.", "again", f"{turn}"],
        )
        clean_row = turn, role, f"Turn {turn}{rng.choice('.!?')} "
        rows.append(
            tuple(
                rng.choice(options) if rng.random() < noise_rate else value
                for value, options in zip(clean_row, noisy_values)
            )
        )
    return rows


def test_all_short_role_patterns_match_brute_force():
    for pattern in (
        "".join(symbols)
        for length in range(5)
        for symbols in product("suaxSUA-", repeat=length)
    ):
        assert (
            alignment.cheapest_repair(pattern)[:2]
            == brute_force_min_cost_edits(make_turns(pattern))[:2]
        ), pattern


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from(["ua", "uauaua", *"suaxSUAX-"]), max_size=16).map("".join)
)
def test_banded_alignment_preserves_min_cost_and_tie_breaking(pattern):
    cost, audit, repaired_turns = brute_force_min_cost_edits(make_turns(pattern))
    assert alignment.cheapest_repair(pattern) == (
        cost,
        audit,
        "".join(role[0] for role, _ in repaired_turns),
    )


def test_low_cost_bound_prunes_candidate_lengths_and_narrows_band(monkeypatch):
    dp_tables = []
    original_align = alignment._EditDistanceTable.align
    monkeypatch.setattr(
        alignment._EditDistanceTable,
        "align",
        lambda *args: dp_tables.append(args[0]) or original_align(*args),
    )
    assert (
        alignment.cheapest_repair("ua" * 200 + "a" + "ua" * 200).audit
        == "K" * 400 + "I" + "K" * 401
    )
    assert len(dp_tables) == 2 and max(map(len, dp_tables[0].columns.values())) <= 3


@pytest.mark.parametrize("section_turns", [3, 64])
def test_repairs_match_brute_force_regardless_of_section_size(spark, section_turns):
    rng = random.Random(0)
    conversations = [
        random_conversation(rng, length)
        for length in [*range(1, 13)] * 12 + [64, 65, 200]
    ]
    rows = [
        (conv_id, *row)
        for conv_id, conversation in enumerate(conversations)
        for row in conversation
    ]
    rng.shuffle(rows)
    sections_df = repair.repair_conversations(
        table(spark, TURNS_SCHEMA, rows), section_turns
    )
    report_df = repair.build_repair_report(sections_df)
    expected = list(map(report_by_hand, conversations))
    assert values(report_df, *report_df.columns[1:], by="conv_id") == expected

    turn_keys = values(
        repair.explode_repaired_turns(sections_df),
        "conv_id",
        "turn",
        by=["conv_id", "turn"],
    )
    assert turn_keys == [
        (n, turn)
        for n, report in enumerate(expected)
        for turn in range(len(report[-2].replace("D", "")))
    ]


def test_handles_edge_case_turns(spark):
    long_text = generate_text(0, 300_000)
    rows = [
        (1, 5, "assistant", long_text),
        (1, None, "user", "First?"),
        (1, 9, None, None),
        (None, 0, "user", "x."),
    ]
    rows += [(2, 0, "user", "Twice.")] * 2 + [(2, 0, "tool", "Tied.")]
    rows += [(3, -(2**63), "user", " "), (3, 2**63 - 1, "user", "")]
    turns_df = table(spark, TURNS_SCHEMA, rows).withColumns(
        {name: lit("x") for name in ("section", "turns", "n_turns")}
    )
    sections_df = repair.repair_conversations(turns_df, section_turns=2)
    assert values(
        repair.explode_repaired_turns(sections_df),
        "conv_id",
        "role",
        "text",
        by=["conv_id", "turn"],
    ) == [
        (1, "user", "First?"),
        (1, "assistant", long_text),
        (2, "user", "Tied."),
        (2, "assistant", "Twice."),
    ]
    report_df = repair.build_repair_report(
        sections_df, table(spark, "conv_id long", [(1,), (4,), (4,), (None,)])
    )
    assert values(
        report_df,
        "gaps",
        "blank",
        "duplicate",
        "truncated",
        "illegal",
        "cost",
        "audit",
        by="conv_id",
    ) == [
        (3, 1, 0, 1, 1, 4, "KKD"),
        (0, 0, 1, 0, 2, 7, "RRD"),
        (2**63 - 1, 2, 0, 0, 1, 6, "DD"),
        (0, 0, 0, 0, 0, 0, ""),
    ]
    assert (
        values(report_df, "repaired_sha256", by="conv_id")[2:]
        == [hashlib.sha256().hexdigest()] * 2
    )


def test_handles_empty_input_and_rejects_invalid_section_size(spark):
    turns_df = table(spark, TURNS_SCHEMA, [])
    assert repair.build_repair_report(
        repair.repair_conversations(turns_df), turns_df
    ).isEmpty()
    with pytest.raises(ValueError):
        repair.repair_conversations(turns_df, section_turns=0)


def test_job_outputs_only_well_formed_conversations(spark, medium_dir, tmp_path):
    turns_df = jobs.repaired_conversations(spark, medium_dir, str(tmp_path))
    role_patterns_df = turns_df.groupBy("conv_id").agg(
        expr("listagg(left(role, 1)) WITHIN GROUP (ORDER BY turn) AS spelled")
    )
    assert all(
        re.fullmatch("s?(ua)+", row.spelled) for row in role_patterns_df.collect()
    )
    assert (
        spark.read.parquet(str(tmp_path / "repairs")).filter("audit LIKE '%I'").count()
        > 0
    )
