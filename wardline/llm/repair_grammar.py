"""Find minimum-cost edits that make a conversation well formed, using weighted CYK parsing within a task.

A conversation is well formed if its role initials match ``(s?(ua)+)?``. The repair grammar is in
Chomsky normal form. It has a nonterminal ``(p, q)`` for the spans that take a conversation from
stage ``p`` to stage ``q``, and these rules::

    (p, q) -> (p, r) (r, q)
    (p, q) -> a row that is kept (K), or reassigned the role that leads from p to q (R)
    (p, p) -> a row that is deleted (D)

Insertions (I) consume no rows. They form the empty-span cell, under which every other cell is closed.
A cell holds the minimum ``(cost, audit)`` for each nonterminal, where the audit is the edit script.
Two scripts with the same span and cost are never prefixes of each other, so an optimal derivation
consists of optimal subderivations.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STAGES = range(4)
_FINAL_STAGES = (START, AFTER_ASSISTANT)

# Maps each stage to the role an edit may assign to the next turn and the resulting stage.
_TRANSITIONS = {
    START: ("user", AFTER_USER),
    AFTER_SYSTEM: ("user", AFTER_USER),
    AFTER_USER: ("assistant", AFTER_ASSISTANT),
    AFTER_ASSISTANT: ("user", AFTER_USER),
}

# A row's terminal is its role initial or OTHER_ROLE (uppercase if truncated), or UNUSABLE.
INITIALS, OTHER_ROLE, UNUSABLE = "sua", "o", "-"

_CHART_ROWS = 12
_MAX_CACHED_SPANS = 20_000

Nonterminal = tuple[int, int]
Cell = dict[Nonterminal, tuple[int, str]]


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a row is free; ``truncated`` is added for a truncated row that isn't deleted."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if self.insert < 1 or min(self.rerole, self.delete, self.truncated) < 0:
            raise ValueError(
                "an insertion must cost something, and no cost may be negative"
            )


class Chart:
    """CYK chart that caches cells by terminal sequence, so all conversations in a task can reuse them."""

    def __init__(self, costs: EditCosts) -> None:
        self._costs, self._cells = costs, {}
        self._empty = {(stage, stage): (0, "") for stage in STAGES}
        self._empty |= {
            (stage, next_stage): (costs.insert, "I")
            for stage, (_, next_stage) in _TRANSITIONS.items()
        }
        self._empty = self._closed(self._empty)

    def parse(self, terminals: str) -> Cell:
        """Return the cell for a non-empty span by filling a chart per 12-row chunk and merging the results."""
        chunks = (
            terminals[start : start + _CHART_ROWS]
            for start in range(0, len(terminals), _CHART_ROWS)
        )
        return merge_cells(
            [self._cells.get(chunk) or self._fill(chunk) for chunk in chunks]
        )

    def _fill(self, terminals: str) -> Cell:
        if len(self._cells) > _MAX_CACHED_SPANS:
            self._cells.clear()
        cells = self._cells
        for length in range(1, len(terminals) + 1):
            for start in range(len(terminals) - length + 1):
                if (span := terminals[start : start + length]) not in cells:
                    splits = [
                        (cells[span[:split_idx]], cells[span[split_idx:]])
                        for split_idx in range(1, length)
                    ]
                    cells[span] = self._closed(
                        _combine_splits(splits) if splits else self._of_row(span)
                    )
        return cells[terminals]

    def _of_row(self, terminal: str) -> Cell:
        cell = {(stage, stage): (self._costs.delete, "D") for stage in STAGES}
        if terminal == UNUSABLE:
            return cell
        initial = terminal.lower()
        penalty = self._costs.truncated * terminal.isupper()
        for stage, (role, next_stage) in _TRANSITIONS.items():
            cell[stage, next_stage] = (
                (penalty, "K")
                if initial == role[0]
                else (penalty + self._costs.rerole, "R")
            )
        if initial == "s":
            cell[START, AFTER_SYSTEM] = (penalty, "K")
        return cell

    def _closed(self, cell: Cell) -> Cell:
        """Apply the binary rules with the empty span on either side until a fixed point is reached."""
        while (
            expanded := _combine_splits([(self._empty, cell), (cell, self._empty)])
        ) != cell:
            cell = expanded
        return cell


def merge_cells(cells: Sequence[Cell]) -> Cell:
    """Merge the cells of adjacent spans pairwise into a single cell.

    Every repair passes through some stage at each split point, so one split gives the same result as trying all.
    """
    while len(cells) > 1:
        cells = [
            _combine_splits([pair]) if len(pair) == 2 else pair[0]
            for pair in batched(cells, 2)
        ]
    return cells[0]


def compact_cell(cell: Cell) -> Cell:
    """Replace each edit script with a letter encoding its sort rank, preserving tie-breaking order."""
    sorted_keys = sorted(
        cell, key=lambda nonterminal: (cell[nonterminal][1], nonterminal)
    )
    return {
        nonterminal: (cell[nonterminal][0], chr(ord("a") + rank))
        for rank, nonterminal in enumerate(sorted_keys)
    }


def best_root(cell: Cell) -> Nonterminal:
    """Return the root nonterminal of the minimum-cost repair, given the cell for a whole conversation."""
    return min(((START, stage) for stage in _FINAL_STAGES), key=cell.__getitem__)


def replay_edits(
    edits: str, terminals: str, stage: int
) -> Iterator[tuple[int | None, str | None]]:
    """Yield each repaired turn's source row index (None if inserted) and new role (None if unchanged)."""
    row_indices = iter(range(len(terminals)))
    for edit in edits:
        row_idx = None if edit == "I" else next(row_indices)
        if edit != "D":
            role, next_stage = _TRANSITIONS[stage]
            stage = (
                AFTER_SYSTEM
                if edit == "K" and terminals[row_idx] in "sS"
                else next_stage
            )
            yield row_idx, None if edit == "K" else role


def _combine_splits(splits: Iterable[tuple[Cell, Cell]]) -> Cell:
    """Return the minimum-cost binary derivation of each nonterminal over the given splits of a span."""
    cell: Cell = {}
    for left, right in splits:
        for (start_stage, mid_stage), (cost, edits) in left.items():
            for end_stage in STAGES:
                if right_entry := right.get((mid_stage, end_stage)):
                    candidate = (cost + right_entry[0], edits + right_entry[1])
                    if candidate < cell.setdefault((start_stage, end_stage), candidate):
                        cell[start_stage, end_stage] = candidate
    return cell
