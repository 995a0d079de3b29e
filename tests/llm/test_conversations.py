"""Test conversation repair against an exhaustive edit search. All chat turns are synthetic."""

import heapq
import random
import re
from hashlib import sha256
from itertools import pairwise, product

import numpy as np
import pytest

from gablecast.llm import frames
from gablecast.llm.conversations import ConversationRepair
from gablecast.llm.edit_paths import EDITS, EMPTY, IMPOSSIBLE, EditPaths
from gablecast.sources.tables import create_small_df
from tests.llm.made_up import add_conflicting_columns

SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ["user", "assistant"] * 4 + ["system", "tool", "agent", "User", "", None]
TEXTS = ["Hi.", "Why? \n", "cut off", "so. ", "", " \t\x0b", None, "é!", "a\nb."]


def search(turns):
    """Return (cost, audit, repaired turns) by uniform-cost search over (role, text, fault) turns."""
    heap, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, index, repaired = heapq.heappop(heap)
        initials = "".join(role[:1] or "?" for role, _ in repaired)
        if not re.fullmatch("s?(ua)*u?", initials) or (index, initials[-1:]) in visited:
            continue
        visited.add((index, initials[-1:]))
        if index == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, list(repaired)
        steps = [(5, "I", [(new_role, "")]) for new_role in ("user", "assistant")]
        for role, text, fault in turns[index : index + 1]:
            steps.append((2, "D", []))
            if fault not in ("blank", "duplicate"):
                penalty = 5 * (fault == "truncated")
                steps.append((penalty, "K", [(role, text)]))
                steps += [
                    (1 + penalty, "R", [(new_role, text)])
                    for new_role in ("user", "assistant")
                ]
        for edit_cost, edit, new_turns in steps:
            next_index = index + (edit != "I")
            heapq.heappush(
                heap,
                (cost + edit_cost, audit + edit, next_index, (*repaired, *new_turns)),
            )


def compute_expected_report_and_turns(rows):
    """Return the expected report and repaired turns for a conversation's (turn, role, text) rows."""
    filled = [
        (turn, *(" " if field is None else field for field in fields))
        for turn, *fields in rows
    ]
    turns, seen = [], set()
    for _, role, text in sorted(
        filled, key=lambda row: (row[0] is not None, row[0] or 0, row[1:])
    ):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        truncation_fault = (
            None if non_whitespace and non_whitespace[-1] in ".!?" else "truncated"
        )
        fault = "duplicate" if (role, text) in seen else truncation_fault
        turns.append((role, text, fault if non_whitespace else "blank"))
        seen.add((role, text))
    turn_numbers = {turn for turn, *_ in rows if turn is not None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    fault_counts = [
        [turn[2] for turn in turns].count(f)
        for f in ("blank", "duplicate", "truncated")
    ]
    invalid_transitions = sum(
        a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
    )
    cost, audit, repaired = search(turns)
    digest = sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
    return (
        gaps if gaps < 2**63 else None,
        *fault_counts,
        invalid_transitions,
        cost,
        audit,
        digest,
    ), repaired


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(4)

    def make_turn(turn_limit):
        text = rng.choice(
            [rng.choice(TEXTS), f"Note {rng.random()}.", f"{rng.random()}!"]
        )
        return rng.choice([None, *range(turn_limit)]), rng.choice(ROLES), text

    turns_by_id = {
        n: [make_turn(12) for _ in range(rng.randint(1, 14))] for n in range(150)
    }
    turns_by_id[None] = [make_turn(9) for _ in range(9)]
    turns_by_id[-1] = [make_turn(400) for _ in range(300)]
    turns_by_id[-2] = [(None, None, None)] * 30 + [(1, "user", "Same.")] * 40
    turns_by_id[-3] = [
        (-(2**63), "user", "long " * 200_000 + "."),
        (2**63 - 1, "assistant", "Yes."),
    ]
    return turns_by_id


def test_edit_paths_are_optimal_for_all_short_sequences():
    turn_types = [*product("suax", [0]), *product("ua", [5]), ("u", IMPOSSIBLE)]
    sequences = [seq for size in range(5) for seq in product(turn_types, repeat=size)]
    role_codes, penalties = zip(
        *(("suax".index(role), penalty) for seq in sequences for role, penalty in seq)
    )
    sizes = np.array(list(map(len, sequences)))
    entry_states = np.full(len(sequences), EMPTY)
    paths = EditPaths(
        np.array(role_codes), np.array(penalties), sizes, np.ones(len(sequences), bool)
    )
    exit_states = paths.best_exits(entry_states)
    path = paths.follow(entry_states, exit_states)
    fault_by_penalty = {0: None, 5: "truncated", IMPOSSIBLE: "blank"}
    for i, (seq, edits) in enumerate(
        zip(sequences, np.split(path.edits, path.bounds[1:]))
    ):
        actual = paths.costs[i, EMPTY, exit_states[i]], "".join(
            EDITS[edit] for edit in edits
        )
        assert (
            actual
            == search([(role, "", fault_by_penalty[penalty]) for role, penalty in seq])[
                :2
            ]
        )


@pytest.mark.parametrize(
    ("segment_turns", "broadcast"), [(1024, True), (7, True), (1, False)]
)
def test_repairs_are_independent_of_segment_size(
    spark, uncoalesced, conversations, segment_turns, broadcast, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", frames.BROADCAST_BYTES * broadcast)
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    turns_df = add_conflicting_columns(
        create_small_df(spark, rows, SCHEMA).repartition(3)
    )
    repair = ConversationRepair.of(turns_df, segment_turns)
    expected = {
        conv_id: compute_expected_report_and_turns(turns)
        for conv_id, turns in conversations.items()
    }
    actual = {row.conv_id: (row[1:], []) for row in repair.report().collect()}
    for row in repair.turns().orderBy("segment", "place").collect():
        actual[row.conv_id][1].append((row.role, row.text))
    assert actual == expected
    for segments_df in filter(None, (repair.whole, repair.cut)):
        assert segments_df.selectExpr("max(size(turns))").first()[0] <= segment_turns


def test_empty_input_produces_empty_report(spark):
    repair = ConversationRepair.of(create_small_df(spark, [], SCHEMA))
    assert repair.report().count() == repair.turns().count() == 0
