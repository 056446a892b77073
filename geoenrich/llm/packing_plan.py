"""Packing by counts: how many sequences of which lengths, before any piece is placed.

Lengths are whole numbers up to the capacity, so the plan needs only the number of pieces
of each length and is as small for a large corpus as for a small one.

Large pieces follow linear grouping: sorted by length they fall into groups of about equal
size, every length counts as its group's largest, and few such sizes are left.  For these
the plan looks for full configurations: the largest size left is completed by the subset of
the others that fills a sequence best, and the configuration is used as often as the
supply lasts.  The small pieces then go where they fit best.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class Configuration:
    """``times`` sequences that each hold ``sizes[group]`` pieces of a group."""

    first_sequence: int
    times: int
    sizes: Mapping[int, int]


def group_lengths(counts: Mapping[int, int], groups: int) -> dict[int, int]:
    """Each length's group, named by its largest length; about equally many pieces in each."""
    share = max(1.0, sum(counts.values()) / groups)
    group_of, name, held = {}, 0, 0
    for length in sorted(counts, reverse=True):
        if not held or held + counts[length] / 2 > share:
            name, held = length, 0
        group_of[length] = name
        held += counts[length]
    return group_of


def _fill(space: int, supply: Mapping[int, int]) -> Counter:
    """The pieces that fill ``space`` best: bit ``s`` of a set says that the sum ``s`` can be had.

    Sizes enter in rising order, so that the way back takes the largest first and leaves the
    small ones for later sequences.
    """
    limit, reached, steps = (1 << (space + 1)) - 1, 1, []
    for size in sorted(s for s in supply if s <= space):
        for _ in range(min(supply[size], space // size)):
            grown = reached | (reached << size) & limit
            if grown == reached:
                break
            steps.append((size, reached))
            reached = grown
    left, taken = reached.bit_length() - 1, Counter()
    for size, before in reversed(steps):
        if left >= size and before >> (left - size) & 1:
            taken[size] += 1
            left -= size
    return taken


def configure(counts: Mapping[int, int], capacity: int) -> list[Configuration]:
    """Configurations that use up all pieces; ``counts`` is by group size."""
    supply, plan, sequences = Counter({s: n for s, n in counts.items() if n}), [], 0
    while supply:
        largest = max(supply)
        supply[largest] -= 1
        sizes = _fill(capacity - largest, +supply)
        supply[largest] += 1
        sizes[largest] += 1
        times = min(supply[s] // n for s, n in sizes.items())
        plan.append(Configuration(sequences, times, dict(sizes)))
        sequences += times
        supply.subtract({s: n * times for s, n in sizes.items()})
        supply = +supply
    return plan


@dataclass(frozen=True)
class Placement:
    """Pieces ``first_piece, ...`` of a length go to sequences ``first_sequence, ...`` of those
    that had ``space`` tokens free; ``count`` of them, one each."""

    length: int
    first_piece: int
    count: int
    space: int
    first_sequence: int


def fit_small(counts: Mapping[int, int], spaces: Mapping[int, int], capacity: int) -> tuple[list[Placement], int]:
    """Best fit, longest first: each piece goes where the least space would be left.

    ``spaces`` counts the sequences by their free tokens.  Returns the placements and how
    many new sequences they open; those count as sequences with ``capacity`` free, after
    the given ones.
    """
    runs = defaultdict(list)                     # by free tokens now: (space at first, first, end)
    for space, number in spaces.items():
        runs[space].append((space, 0, number))
    placements, opened = [], spaces.get(capacity, 0)
    for length in sorted(counts, reverse=True):
        placed = 0
        while placed < counts[length]:
            free = next((f for f in range(length, capacity + 1) if runs[f]), None)
            if free is None:
                needed = -(-(counts[length] - placed) // (capacity // length))
                runs[capacity].append((capacity, opened, opened + needed))
                opened += needed
                continue
            space, first, end = runs[free].pop()
            take = min(end - first, counts[length] - placed)
            placements.append(Placement(length, placed, take, space, first))
            runs[free - length].append((space, first, first + take))
            if first + take < end:
                runs[free].append((space, first + take, end))
            placed += take
    return placements, opened - spaces.get(capacity, 0)
