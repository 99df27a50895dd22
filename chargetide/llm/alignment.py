"""Find the minimum-cost edits that make turns alternate, using Wagner-Fischer alignment with Ukkonen's banding.

The role initials of a well-formed conversation match ``s?(ua)+`` or are empty, so there are at most two
valid *targets* of each length. Targets closest in length to the input are aligned first. The best cost
so far is then used to prune targets by length difference and to narrow the band for the rest.

Turns are encoded as a *shape* string with one character per turn: the role's initial, or ``x`` for any
other role, in upper case if the turn is truncated; or ``-`` for a turn that must be deleted.
"""

from itertools import pairwise
from typing import NamedTuple

KEEP, REROLE, DELETE, INSERT = "KRDI"
EDIT_COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATION_COST = 1

OTHER_ROLE, DOOMED = "x", "-"
# The state is the role initial of the last turn, or START_STATE before the first turn.
START_STATE = "^"
STATES = f"{START_STATE}sua"
COMPLETE = f"{START_STATE}a"

# Minimum cost of an insertion or deletion, given that truncation costs are charged up front.
_MIN_INDEL_COST = min(EDIT_COSTS[INSERT], EDIT_COSTS[DELETE] - TRUNCATION_COST)


class Repair(NamedTuple):
    """A repair's ``cost``, its edit script (``audit``, one letter per edit) and the resulting role initials (``target``)."""

    cost: int
    audit: str
    target: str


def cheapest_repair(
    shape: str, state: str = START_STATE, ends: str = COMPLETE, is_last: bool = True
) -> Repair | None:
    """Return the minimum-cost repair from ``state`` to any state in ``ends``, or None if none exists.

    Ties go to the lexicographically smallest edit script. Unless ``is_last`` is set, trailing insertions
    are deferred to the next segment of turns.
    """
    turns = shape.replace(DOOMED, "")
    targets = sorted(
        _candidate_targets(turns, state, ends),
        key=lambda target: abs(len(target) - len(turns)),
    )
    lower_bounds = _prefix_cost_lower_bounds(turns)
    best = None
    limit = 0
    slack = 0
    # Double the band until a repair is found, up to the cost of deleting every turn and inserting a pair.
    while (
        best is None
        and limit < EDIT_COSTS[DELETE] * len(turns) + 2 * EDIT_COSTS[INSERT]
    ):
        table = _EditDistanceTable(turns, lower_bounds, is_last)
        limit = lower_bounds[-1] + slack
        slack = 2 * slack + _MIN_INDEL_COST
        for target in targets:
            if _MIN_INDEL_COST * abs(len(target) - len(turns)) > limit:
                break
            candidate = table.align(target, limit)
            if candidate and (best is None or candidate < best):
                best, limit = candidate, candidate.cost
    if best is None:
        return None
    fixed_cost = EDIT_COSTS[DELETE] * shape.count(DOOMED) + TRUNCATION_COST * sum(
        map(str.isupper, turns)
    )
    return Repair(
        best.cost + fixed_cost, _add_forced_deletions(best.audit, shape), best.target
    )


def _candidate_targets(turns: str, state: str, ends: str) -> set[str]:
    """Return the valid role sequences from ``state`` to a state in ``ends`` that could be optimal for ``turns``."""
    alternating = ("au" if state == "u" else "ua") * (len(turns) + 1)
    prefixes = ("", "s") if state == START_STATE and "s" in turns.lower() else ("",)
    sequences = (
        prefix + alternating[:length]
        for prefix in prefixes
        for length in range(len(alternating) + 1)
    )
    return {sequence for sequence in sequences if (state + sequence)[-1] in ends}


def _prefix_cost_lower_bounds(turns: str) -> list[int]:
    """Return a cost lower bound for each prefix: one edit per unknown role and per adjacent pair of equal roles."""
    lower_bounds, roles = [0, 0], f" {turns.lower()}"
    for prev_role, role in pairwise(roles):
        lower_bounds.append(
            max(
                lower_bounds[-1] + _MIN_INDEL_COST * (role == OTHER_ROLE),
                lower_bounds[-2] + _MIN_INDEL_COST * (role == prev_role),
            )
        )
    return lower_bounds[1:]


class _EditDistanceTable:
    """Wagner-Fischer table for a sequence of turns, with one column per target suffix.

    The table is filled backwards, so targets of different lengths share columns and the backtrace runs
    forwards, which lets it break ties by taking the lexicographically smallest edit first.
    """

    def __init__(self, turns: str, lower_bounds: list[int], is_last: bool) -> None:
        self.turns = turns
        self.floors = lower_bounds
        self.is_last = is_last
        self.columns: dict[str, dict[int, tuple[int, str]]] = {}

    def align(self, target: str, limit: int) -> Repair | None:
        """Return the best alignment with ``target``, or None if its cost exceeds ``limit``.

        Columns are cached, so ``limit`` must not increase between calls.
        """
        for suffix in (target[start:] for start in range(len(target), -1, -1)):
            if suffix not in self.columns:
                self.columns[suffix] = self._band(suffix, limit)
        cost, edit = self.columns[target].get(0, (limit + 1, ""))
        if cost > limit:
            return None
        edit_script, pos, suffix = "", 0, target
        while edit:
            edit_script = edit_script + edit
            pos = pos + (edit != INSERT)
            suffix = suffix[edit != DELETE :]
            _, edit = self.columns[suffix][pos]
        return Repair(cost, edit_script, target)

    def _band(self, suffix: str, limit: int) -> dict[int, tuple[int, str]]:
        """Map each position to the cost and first edit of aligning ``turns[pos:]`` with ``suffix``, pruned by ``limit``."""
        prev_band = self.columns[suffix[1:]] if suffix else {}
        band = {} if suffix else {len(self.turns): (0, "")}
        min_pos = min(prev_band, default=len(self.turns))
        for pos in range(max(prev_band, default=len(self.turns) - 1), -1, -1):
            turn, candidates = self.turns[pos : pos + 1], []
            if pos + 1 in band:
                candidates.append(
                    (
                        band[pos + 1][0]
                        + EDIT_COSTS[DELETE]
                        - TRUNCATION_COST * turn.isupper(),
                        DELETE,
                    )
                )
            if pos in prev_band and suffix[0] != "s" and (turn or self.is_last):
                candidates.append((prev_band[pos][0] + EDIT_COSTS[INSERT], INSERT))
            if pos + 1 in prev_band and (turn.lower() == suffix[0] or suffix[0] != "s"):
                edit = KEEP if turn.lower() == suffix[0] else REROLE
                candidates.append((prev_band[pos + 1][0] + EDIT_COSTS[edit], edit))
            if candidates and min(candidates)[0] + self.floors[pos] <= limit:
                band[pos] = min(candidates)
            elif pos < min_pos:
                break
        return band


def _add_forced_deletions(edit_script: str, shape: str) -> str:
    """Merge forced deletions into the edit script. Deletions sort first, so each precedes any adjacent insertion."""
    edits, merged = iter(edit_script), []
    for turn in shape:
        merged.append(DELETE if turn == DOOMED else next(edits))
        while merged[-1] == INSERT:
            merged.append(next(edits))
    return "".join([*merged, *edits])
