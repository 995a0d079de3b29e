"""Find minimum-cost edits that give conversation segments a valid role order.

A valid conversation is either empty or an optional system turn followed by complete user/assistant
exchanges. A *node* represents a position in a segment, the conversation state at that position, and
the segment's target exit state. Dynamic programming computes each node's minimum cost, which
identifies the arcs on optimal paths.

Ties are broken deterministically by the ASCII order of each path's *audit string*, its sequence of
one-letter edit codes. Prefix doubling ranks nodes by the first 1, 2, 4, ... characters of their
smallest audit string: each new rank combines the node's previous rank with that of its jump
pointer's target. The final ranks compare paths without building strings, and binary lifting over
the same pointers finds the selected path's n-th edit. All segments in a batch are processed at once.
"""

from typing import NamedTuple

import numpy as np

from gablecast.llm.batches import ranges

EMPTY, PRIMED, ASKED, ANSWERED = STATES = range(4)
# Edit codes in ASCII order, and their costs.
EDITS = "DIKR"
DELETE, INSERT, KEEP, REROLE = range(len(EDITS))
EDIT_COSTS = (2, 5, 0, 1)
TRUNCATION_COST = 5
IMPOSSIBLE = 2**28
# Role initials that a turn may keep. Any other initial is encoded as len(ROLE_INITIALS).
ROLE_INITIALS = "sua"

_INVALID_STATE = len(STATES)
# Next state after a turn with the expected role, indexed by current state.
_EXPECTED_ROLE_TRANSITIONS = np.array([ASKED, ASKED, ANSWERED, ASKED])
# Next state after a turn that keeps its role, indexed by role initial and current state.
_KEEP_TRANSITIONS = np.array(
    [
        [PRIMED, _INVALID_STATE, _INVALID_STATE, _INVALID_STATE],
        [ASKED, ASKED, _INVALID_STATE, ASKED],
        [_INVALID_STATE, _INVALID_STATE, ANSWERED, _INVALID_STATE],
        [_INVALID_STATE, _INVALID_STATE, _INVALID_STATE, _INVALID_STATE],
    ]
)


class Path(NamedTuple):
    """The concatenated edits of all segments, with segment offsets in ``bounds``.

    For each edit, ``turns`` holds the segment-relative index of the turn it applies to or inserts
    before. ``states`` holds the state before the edit, which determines the expected role.
    """

    edits: np.ndarray
    turns: np.ndarray
    states: np.ndarray
    bounds: np.ndarray


class EditPaths:
    """Optimal path costs and ranks, indexed by segment, entry state and exit state."""

    def __init__(
        self,
        role_codes: np.ndarray,
        penalties: np.ndarray,
        sizes: np.ndarray,
        closes: np.ndarray,
    ) -> None:
        """Compute the optimal paths for a batch of segments.

        ``role_codes`` and ``penalties`` give each turn's encoded role initial and the penalty for
        retaining it. ``sizes`` and ``closes`` give each segment's turn count and whether it ends
        the conversation.
        """
        # Each segment has one position before each turn, plus one at the end.
        self._ends = np.cumsum(sizes + 1) - 1
        self._starts = self._ends - sizes
        end_offsets = np.cumsum(sizes)
        self._kept_to = _KEEP_TRANSITIONS[
            np.insert(role_codes, end_offsets, len(ROLE_INITIALS))
        ]
        self._arc_costs = _arc_costs(
            np.insert(penalties, end_offsets, 0), self._ends, closes
        )
        cost_to_go = self._least_costs(sizes, closes)
        self.costs = cost_to_go[self._starts, :_INVALID_STATE]
        self.ranks = self._rank(*self._least_arcs(cost_to_go))[self._entries]

    def best_exits(self, entry_states: np.ndarray) -> np.ndarray:
        """Return each segment's minimum-cost exit state, breaking ties by lowest rank."""
        segments = np.arange(len(entry_states))
        return np.lexsort(
            (self.ranks[segments, entry_states], self.costs[segments, entry_states])
        )[:, 0]

    def follow(self, entry_states: np.ndarray, exit_states: np.ndarray) -> Path:
        """Reconstruct each segment's optimal path between the given entry and exit states."""
        start_nodes = self._entries[
            np.arange(len(entry_states)), entry_states, exit_states
        ]
        lengths = self._lengths[start_nodes]
        nodes = np.repeat(start_nodes, lengths)
        steps = ranges(np.zeros_like(lengths), lengths)
        for bit, pointers in enumerate(self._pointers):
            nodes = np.where(steps >> bit & 1, pointers[nodes], nodes)
        turns = self._places[nodes] - np.repeat(self._starts, lengths)
        return Path(
            self._edits[nodes],
            turns,
            self._states[nodes],
            np.append(0, lengths.cumsum()),
        )

    def _least_costs(self, sizes: np.ndarray, closes: np.ndarray) -> np.ndarray:
        """Compute the minimum cost to finish a segment, by position, state and exit state."""
        cost_to_go = np.full(
            (len(self._kept_to) + 1, _INVALID_STATE + 1, len(STATES)),
            IMPOSSIBLE,
            np.int32,
        )
        for state in STATES:
            is_valid_exit = ~closes | (state in (EMPTY, ANSWERED))
            cost_to_go[self._ends[is_valid_exit], state, state] = 0
        for offset_from_end in range(sizes.max(initial=0) + 1):
            positions = self._ends[sizes >= offset_from_end] - offset_from_end
            # More than two consecutive insertions would only revisit a state.
            for edit in (DELETE, KEEP, REROLE, INSERT, INSERT):
                candidate_costs = self._cost_through(edit, positions, cost_to_go)
                cost_to_go[positions, :_INVALID_STATE] = np.minimum(
                    cost_to_go[positions, :_INVALID_STATE], candidate_costs
                )
        return cost_to_go

    def _heads(self, edit: int, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and state after an edit, indexed by current position and state."""
        if edit == KEEP:
            return positions[:, None] + 1, self._kept_to[positions]
        next_states = np.array(STATES) if edit == DELETE else _EXPECTED_ROLE_TRANSITIONS
        return positions[:, None] + (edit != INSERT), next_states

    def _cost_through(
        self, edit: int, positions: np.ndarray, cost_to_go: np.ndarray
    ) -> np.ndarray:
        return (
            self._arc_costs[edit, positions, None, None]
            + cost_to_go[self._heads(edit, positions)]
        )

    def _least_arcs(self, cost_to_go: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Assign node IDs starting at 1 and return each node's first optimal edit and successor.

        A node's outgoing arcs have distinct edit codes, so the first code is enough to break ties.
        ID 0 is the sentinel that terminates every path.
        """
        positions = np.arange(len(self._kept_to))
        is_node = cost_to_go < IMPOSSIBLE
        is_node[self._ends] &= cost_to_go[self._ends] > 0
        node_ids = np.where(
            is_node, is_node.cumsum(dtype=np.int32).reshape(cost_to_go.shape), 0
        )
        self._places, self._states, _ = (
            np.append(0, index) for index in is_node.nonzero()
        )
        self._entries, unpadded = (
            node_ids[self._starts, :_INVALID_STATE],
            np.s_[:-1, :_INVALID_STATE],
        )
        edits = np.full(len(self._places), -1)
        pointers = np.zeros(len(self._places), np.int32)
        for edit in reversed(range(len(EDITS))):
            is_optimal = is_node[unpadded] & (
                self._cost_through(edit, positions, cost_to_go) == cost_to_go[unpadded]
            )
            edits[node_ids[unpadded][is_optimal]] = edit
            pointers[node_ids[unpadded][is_optimal]] = node_ids[
                self._heads(edit, positions)
            ][is_optimal]
        return edits, pointers

    def _rank(self, edits: np.ndarray, pointers: np.ndarray) -> np.ndarray:
        """Rank nodes by full audit string, storing the jump pointers for each doubling level."""
        self._edits, self._pointers = edits, []
        ranks, self._lengths = edits + 1, (edits >= 0).astype(np.int64)
        while pointers.any():
            self._pointers.append(pointers)
            _, ranks = np.unique(
                ranks * (ranks.max() + 1) + ranks[pointers], return_inverse=True
            )
            self._lengths += self._lengths[pointers]
            pointers = pointers[pointers]
        return ranks


def _arc_costs(
    penalties: np.ndarray, end_positions: np.ndarray, closes: np.ndarray
) -> np.ndarray:
    """Compute the cost of each edit at each position.

    At the end of a segment only insertions are allowed, and only if it closes the conversation.
    """
    costs = np.tile(np.array(EDIT_COSTS, np.int32)[:, None], len(penalties))
    costs[[KEEP, REROLE]] += penalties.astype(np.int32)
    costs[:, end_positions] = IMPOSSIBLE
    costs[INSERT, end_positions[closes]] = EDIT_COSTS[INSERT]
    return costs
