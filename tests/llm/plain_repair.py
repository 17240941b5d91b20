"""Reference implementation of conversation repair, using uniform-cost search over edits instead of a grammar."""

from __future__ import annotations

import hashlib
import heapq
import re
from collections.abc import Iterable
from itertools import pairwise

from wardline.llm.repair_grammar import EditCosts

Turn = tuple[str, str]


def detect_faults(turns: list[Turn]) -> list[str | None]:
    faults, seen = [], set()
    for role, text in turns:
        stripped = re.sub(r"[\x20\x09-\x0D]", "", text)
        checks = {
            "blank": not stripped,
            "duplicate": (role, text) in seen,
            "truncated": stripped[-1:] not in ".!?",
        }
        faults.append(next((name for name, applies in checks.items() if applies), None))
        seen.add((role, text))
    return faults


def find_min_cost_repair(
    turns: list[Turn], costs: EditCosts = EditCosts()
) -> tuple[int, str, list[Turn]]:
    faults = detect_faults(turns)
    frontier = [(0, "", 0, [])]
    visited = set()
    while True:
        cost, audit, pos, repaired = heapq.heappop(frontier)
        initials = "".join(role[:1] or "?" for role, _ in repaired)
        if not re.fullmatch("s?(ua)*u?", initials) or (pos, initials[-1:]) in visited:
            continue
        visited.add((pos, initials[-1:]))
        if pos == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, repaired

        steps = [(costs.insert, "I", [(role, "")]) for role in ("user", "assistant")]
        if pos < len(turns):
            steps.append((costs.delete, "D", []))
            if faults[pos] not in ("blank", "duplicate"):
                penalty = costs.truncated * (faults[pos] == "truncated")
                steps.append((penalty, "K", [turns[pos]]))
                steps += [
                    (penalty + costs.rerole, "R", [(role, turns[pos][1])])
                    for role in ("user", "assistant")
                ]
        for edit_cost, edit, new_turns in steps:
            heapq.heappush(
                frontier,
                (
                    cost + edit_cost,
                    audit + edit,
                    pos + (edit != "I"),
                    repaired + new_turns,
                ),
            )


def group_by_conversation(
    rows: Iterable[tuple],
) -> dict[int, list[tuple[int | None, str, str]]]:
    grouped = {}
    sort_keys = (
        (conv_id, turn is not None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in rows
    )
    for conv_id, has_turn, turn, role, text in sorted(sort_keys):
        grouped.setdefault(conv_id, []).append((turn if has_turn else None, role, text))
    return grouped


def build_repair_reports(
    rows: Iterable[tuple], conv_ids: Iterable[int] = (), costs: EditCosts = EditCosts()
) -> list[tuple]:
    """Return a repair report for each conversation in ``rows`` or ``conv_ids``, sorted by id."""
    grouped, reports = group_by_conversation(rows), []
    for conv_id in sorted({*grouped, *conv_ids}):
        conv_rows = grouped.get(conv_id, [])
        turns, turn_numbers = [row[1:] for row in conv_rows], {
            row[0] for row in conv_rows
        } - {None}
        n_gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        fault_counts = map(
            detect_faults(turns).count, ("blank", "duplicate", "truncated")
        )
        n_illegal = sum(
            prev[:1] + curr[:1] not in ("su", "ua", "au")
            for (prev, _), (curr, _) in pairwise(turns)
        )
        cost, audit, repaired = find_min_cost_repair(turns, costs)
        digest = hashlib.sha256(
            "\n".join(f"{role}:{text}" for role, text in repaired).encode()
        ).hexdigest()
        reports.append(
            (
                conv_id,
                n_gaps if n_gaps < 2**63 else None,
                *fault_counts,
                n_illegal,
                cost,
                audit,
                digest,
            )
        )
    return reports
