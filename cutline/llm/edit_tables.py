"""Minimum-cost edits that make roles alternate, using the Four Russians method (Masek and Paterson, 1980).

A valid conversation is either empty or an optional system turn followed by user/assistant pairs. A four-state
automaton recognizes these sequences. At each position, a cost vector holds the minimum cost-to-go from each state.
After subtracting the minimum, only a few dozen distinct vectors are possible, regardless of the remaining turns.
Transitions are therefore precomputed for every block of turns and every vector, and the backward pass over a
conversation takes one lookup per block.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np

# Each turn is encoded as one digit: the index of its role's initial in `INITIALS` (or `OTHER`), plus `TRUNCATED` if it
# is truncated. `SPOILT` marks a turn that must be deleted, and `_NO_TURN` pads the last block.
INITIALS = "sua"
OTHER = 3
TRUNCATED = 4
SPOILT = 8
_NO_TURN = 9
BLOCK_TURNS = 4
START, _PROMPTED, _ASKED, _ANSWERED = STATES = range(4)
_SYMBOLS = range(10)
# The (expected role, next state) pair for each state.
_EXPECTED_TRANSITIONS = (
    ("user", _ASKED),
    ("user", _ASKED),
    ("assistant", _ANSWERED),
    ("user", _ASKED),
)
_MAX_ENTRIES = 2**24


class EditCosts(NamedTuple):
    """Cost of each edit, and the penalty for retaining a truncated turn. Keeping a turn is otherwise free."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3


class Edit(NamedTuple):
    """An edit operation: `D` (delete), `I` (insert), `K` (keep) or `R` (reassign role). `I` and `R` set `role`."""

    letter: str
    role: str | None = None


class BlockTables:
    """Normalized cost vectors indexed by id, with backward transition tables for single turns and blocks of turns.

    Vector 0 is the cost vector at the end of a conversation.
    """

    def __init__(self, costs: EditCosts = EditCosts(), block_turns: int = BLOCK_TURNS):
        if min(*costs[:3], block_turns) < 1 or costs.truncated < 0:
            raise ValueError("edits need a positive cost, and blocks a positive length")
        self.costs, self.block_turns = costs, block_turns
        self.vectors = [
            self._with_inserts(
                [0 if state in (START, _ANSWERED) else math.inf for state in STATES]
            )
        ]
        vector_to_id = {self.vectors[0]: 0}
        self.turn_before = []
        self.choices = []
        turn_costs = []
        for costs_after in self.vectors:
            if len(self.vectors) * len(_SYMBOLS) ** block_turns > _MAX_ENTRIES:
                raise ValueError("these costs and blocks need too large a table")
            predecessors = [self._before(symbol, costs_after) for symbol in _SYMBOLS]
            normalized = [
                tuple(cost - min(costs_before) for cost in costs_before)
                for costs_before in predecessors
            ]
            for vector in normalized:
                if vector_to_id.setdefault(vector, len(vector_to_id)) == len(
                    self.vectors
                ):
                    self.vectors.append(vector)
            self.turn_before.append([vector_to_id[vector] for vector in normalized])
            turn_costs.append([min(costs_before) for costs_before in predecessors])
            self.choices.append(
                [
                    [
                        self._choose(state, symbol, predecessors[symbol], costs_after)
                        for state in STATES
                    ]
                    for symbol in _SYMBOLS[:-1]
                ]
            )

        # A block's digits form its column index. Each iteration prepends one turn to every block.
        step_transitions = np.array(self.turn_before)
        step_costs = np.array(turn_costs)
        block_transitions, block_costs = step_transitions, step_costs
        for _ in range(block_turns - 1):
            block_costs = (
                (step_costs[block_transitions] + block_costs[..., None])
                .swapaxes(1, 2)
                .reshape(len(step_transitions), -1)
            )
            block_transitions = (
                step_transitions[block_transitions]
                .swapaxes(1, 2)
                .reshape(len(step_transitions), -1)
            )
        self.block_before, self.block_cost = (
            table.astype(np.min_scalar_type(table.max()))
            for table in (block_transitions, block_costs)
        )

    def _moves(self, state: int, symbol: int) -> Iterator[tuple[int, Edit, int]]:
        """Yield `(cost, edit, next_state)` for each edit that can consume the turn."""
        yield self.costs.delete, Edit("D"), state
        if symbol != SPOILT:
            (role, next_state), (is_truncated, role_code) = _EXPECTED_TRANSITIONS[
                state
            ], divmod(symbol, TRUNCATED)
            penalty = self.costs.truncated * is_truncated
            initial = INITIALS[role_code : role_code + 1]
            yield penalty + self.costs.rerole, Edit("R", role), next_state
            if initial == role[0]:
                yield penalty, Edit("K"), next_state
            elif initial == "s" and state == START:
                yield penalty, Edit("K"), _PROMPTED

    def _with_inserts(self, vector: Sequence[float]) -> tuple:
        """Relax the cost vector with up to two consecutive inserts; a third would reach the same state as the first."""
        for _ in range(2):
            vector = [
                min(
                    vector[state],
                    self.costs.insert + vector[_EXPECTED_TRANSITIONS[state][1]],
                )
                for state in STATES
            ]
        return tuple(vector)

    def _before(self, symbol: int, costs_after: tuple) -> tuple:
        if symbol == _NO_TURN:
            return costs_after
        return self._with_inserts(
            [
                min(
                    cost + costs_after[target]
                    for cost, _, target in self._moves(state, symbol)
                )
                for state in STATES
            ]
        )

    def _choose(
        self, state: int, symbol: int, costs_before: tuple, costs_after: tuple
    ) -> tuple[list[Edit], int]:
        """Return a turn's optimal edits, including any preceding inserts, and the next state.

        Ties are broken alphabetically by edit letter.
        """
        edits = []
        while not edits or edits[-1].letter == "I":
            role, next_state = _EXPECTED_TRANSITIONS[state]
            candidates = [
                (cost + costs_after[target], edit, target)
                for cost, edit, target in self._moves(state, symbol)
            ]
            _, edit, state = min(
                [
                    *candidates,
                    (
                        self.costs.insert + costs_before[next_state],
                        Edit("I", role),
                        next_state,
                    ),
                ]
            )
            edits.append(edit)
        return edits, state

    def _blocks(self, symbols: str) -> list[str]:
        return ["".join(block) for block in batched(symbols, self.block_turns)]

    def _column(self, block: str) -> int:
        return int(block.ljust(self.block_turns, str(_NO_TURN)))

    def crossing(self, symbols: str) -> list[int]:
        """Map the id of each possible cost vector after the turns to the id of the vector before them."""
        vector_ids = np.arange(len(self.vectors))
        for block in reversed(self._blocks(symbols)):
            vector_ids = self.block_before[vector_ids, self._column(block)]
        return vector_ids.tolist()

    def trace(
        self, symbols: str, state: int = START, after_id: int = 0, is_last: bool = True
    ) -> tuple[list, int, int]:
        """Return the optimal edits, their cost and the end state, given the id of the cost vector after the turns.

        A backward pass looks up the vector after each block, and each block is then expanded into per-turn vectors.
        With the exact cost-to-go known, the forward pass can break every tie alphabetically by edit letter.
        """
        blocks = self._blocks(symbols)
        block_vector_ids = [after_id]
        cost = 0
        for block in reversed(blocks):
            cell = block_vector_ids[-1], self._column(block)
            cost += self.block_cost.item(cell)
            block_vector_ids.append(self.block_before.item(cell))
        cost += self.vectors[block_vector_ids.pop()][state]

        edits = []
        for block in blocks:
            turn_vector_ids = [block_vector_ids.pop()]
            for symbol in block[:0:-1]:
                turn_vector_ids.append(
                    self.turn_before[turn_vector_ids[-1]][int(symbol)]
                )
            for symbol in block:
                turn_edits, state = self.choices[turn_vector_ids.pop()][int(symbol)][
                    state
                ]
                edits += turn_edits
        while is_last and state not in (START, _ANSWERED):
            role, state = _EXPECTED_TRANSITIONS[state]
            edits.append(Edit("I", role))
        return edits, cost - self.vectors[after_id][state], state
