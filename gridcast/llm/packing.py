"""Packing of token pieces into sequences of one length, planned on counts of lengths.

The plan follows linear grouping: long pieces are rounded up to a few sizes shared by
groups of equal cardinality, whole sequences are configured from these sizes, the
pieces themselves then take the places, and short pieces fill the best remaining gap.
Lengths are whole numbers up to the capacity, so the plan works on one count per length
and costs the driver the same for any number of pieces.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

GROUPS = 512
#: Pieces up to a share of the capacity fill gaps instead of taking part in configurations.
#: Which share packs best depends on the lengths, so each is planned and the best plan kept.
SHORT = (1 / 8, 1 / 3, 1)


@dataclass
class Bins:
    """``count`` sequences that hold pieces of the same lengths, in this order."""

    count: int
    lengths: tuple[int, ...]
    free: int


def plan_bins(counts: dict[int, int], capacity: int, groups: int = GROUPS, short: tuple[float, ...] = SHORT) -> list[Bins]:
    """Sequences for ``counts[length]`` pieces of every length from 1 to ``capacity``.

    With a share of 1 in ``short`` the plan needs no more sequences than plain best-fit does.
    """
    plans = [_plan(counts, capacity, groups, share) for share in short]
    return min(plans, key=lambda bins: sum(b.count for b in bins))


def _plan(counts: dict[int, int], capacity: int, groups: int, short: float) -> list[Bins]:
    left = np.zeros(capacity + 1, dtype=object)
    for length, count in counts.items():
        left[length] = count
    limit = int(capacity * short)
    bins = _configure(left, limit, capacity, groups)
    return _fill_gaps(bins, left, limit, capacity)


def _equal_groups(left: np.ndarray, limit: int, groups: int) -> list[range]:
    """Ranges of lengths above ``limit``, longest first, with about equally many pieces."""
    share, found, end, held = max(1, sum(left[limit + 1:]) / groups), [], len(left), 0
    for length in range(len(left) - 1, limit, -1):
        held += left[length]
        if held >= share or length == limit + 1:
            found.append(range(length, end))
            end, held = length, 0
    return [g for g in found if any(left[n] for n in g)]


def _configure(left: np.ndarray, limit: int, capacity: int, groups: int) -> list[Bins]:
    """Take all pieces longer than ``limit`` out of ``left`` and into sequences."""
    bins: list[Bins] = []
    members = _equal_groups(left, limit, groups)
    while any(members):
        sizes = [max(n for n in g if left[n]) for g in members]
        amounts = [sum(left[n] for n in g) for g in members]
        chosen = _fullest(sizes, amounts, capacity)
        times = min(amounts[g] // k for g, k in chosen.items())
        places = [g for g, k in chosen.items() for _ in range(k)]
        while times:
            # the longest pieces of a group go first, and the last place takes the piece that
            # fits best, as the others are shorter than their size; a run lasts while all repeat
            taken = np.zeros(len(left), dtype=object)
            lengths: list[int] = []
            for g in places:
                last = len(lengths) == len(places) - 1 > 0
                fitting = range(limit + 1, capacity - sum(lengths) + 1) if last else members[g]
                length = next(n for n in reversed(fitting) if left[n] > taken[n])
                taken[length] += 1
                lengths.append(length)
            run = min([times, *(left[n] // taken[n] for n in set(lengths))])
            for n in lengths:
                left[n] -= run
            bins.append(Bins(run, tuple(lengths), capacity - sum(lengths)))
            times -= run
            if any(not left[sizes[g]] for g in chosen) or any(sum(left[n] for n in members[g]) < k for g, k in chosen.items()):
                break  # a size is used up, so sizes shrink and a fuller configuration may fit
        members = [g for g in members if any(left[n] for n in g)]
    return bins


def _fullest(sizes: list[int], amounts: list[int], capacity: int) -> dict[int, int]:
    """How many of each size fill a sequence best, the largest size included."""
    first = int(np.argmax(sizes))
    room = capacity - sizes[first]
    reached: dict[int, tuple[int, ...]] = {0: ()}
    for g in sorted(range(len(sizes)), key=lambda g: -sizes[g]):
        for total, parts in list(reached.items()):
            for k in range(1, min((room - total) // sizes[g], amounts[g] - (g == first)) + 1):
                reached.setdefault(total + k * sizes[g], parts + (g,) * k)
        if room in reached:
            break
    chosen = {first: 1}
    for g in reached[max(reached)]:
        chosen[g] = chosen.get(g, 0) + 1
    return chosen


def _fill_gaps(bins: list[Bins], left: np.ndarray, limit: int, capacity: int) -> list[Bins]:
    """Put the short pieces, longest first, into the smallest gap that takes them."""
    by_gap: list[list[Bins]] = [[] for _ in range(capacity + 1)]
    for b in bins:
        by_gap[b.free].append(b)
    for length in range(limit, 0, -1):
        while left[length]:
            gap = next((g for g in range(length, capacity + 1) if by_gap[g]), None)
            if gap is None:
                by_gap[capacity].append(Bins(-(-left[length] // (capacity // length)), (), capacity))
                continue
            b = by_gap[gap].pop()
            each = min(gap // length, left[length])
            used = min(b.count, left[length] // each)
            if used < b.count:
                by_gap[gap].append(Bins(b.count - used, b.lengths, gap))
            left[length] -= used * each
            by_gap[gap - each * length].append(Bins(used, b.lengths + (length,) * each, gap - each * length))
    return [b for gap in by_gap for b in gap if b.lengths]
