"""Bin completion: packs a histogram of lengths into as few bins as it can.

Bins are completed one after the other, always around the largest length left.
Of the sets of lengths that fit beside it only undominated ones are tried, the
fullest first. A depth-first search with that order yields a best-fit packing
as the first incumbent. Other completions are then tried as long as the space
wasted so far would still allow a packing with fewer bins.

Equal bins are completed together, so the work depends on the number of
different lengths, not on the number of items.
"""

from __future__ import annotations

from collections import Counter

import numpy as np

Pattern = tuple[tuple[int, ...], int]


def lower_bound(counts: np.ndarray, capacity: int) -> int:
    """No packing has fewer bins (Martello and Toth's L2)."""
    lengths = np.arange(len(counts))
    total = np.concatenate(([0], np.cumsum(counts * lengths)))
    number = np.concatenate(([0], np.cumsum(counts)))
    best = 0
    for small in range(capacity // 2 + 1):
        alone = number[capacity + 1] - number[capacity - small + 1]
        large = number[capacity - small + 1] - number[capacity // 2 + 1]
        large_total = total[capacity - small + 1] - total[capacity // 2 + 1]
        middle = total[capacity // 2 + 1] - total[small]
        free = large * capacity - large_total
        best = max(best, int(alone + large + max(0, -((free - middle) // capacity))))
    return best


def completions(counts: np.ndarray, room: int, most: int = 4, tries: int = 400) -> list[tuple[int, ...]]:
    """Undominated sets of lengths that fit into `room`, the fullest first.

    A set is dominated if another one holds the same items or larger ones in
    their places. An item that fills the room exactly therefore rules out all
    other sets. At most `tries` sets are looked at.
    """
    if room and room < len(counts) and counts[room]:
        return [(room,)]
    available = np.flatnonzero(counts[:room + 1])[::-1].tolist()
    if not available:
        return [()]
    found: list[tuple[int, tuple[int, ...]]] = []
    left = tries

    def extend(at: int, chosen: list[int], space: int) -> bool:
        """True once a set fills the room exactly."""
        nonlocal left
        grown = False
        for i in range(at, len(available)):
            length = available[i]
            if length > space or counts[length] <= chosen.count(length):
                continue
            grown = True
            if space - length and space - length <= length and counts[space - length] > (
                chosen.count(space - length) + (space - length == length)
            ):
                found.append((0, (*chosen, length, space - length)))
                return True
            if extend(i, [*chosen, length], space - length):
                return True
            if left <= 0:
                return False
        if not grown:
            left -= 1
            found.append((space, tuple(chosen)))
            return space == 0
        return False

    extend(0, [], room)
    ordered = sorted(set(found), key=lambda x: (x[0], [-length for length in x[1]]))
    kept: list[tuple[int, ...]] = []
    for _, chosen in ordered:
        if not any(_dominates(other, chosen) for other in kept):
            kept.append(chosen)
        if len(kept) == most:
            break
    return kept


def _dominates(a: tuple[int, ...], b: tuple[int, ...]) -> bool:
    return len(a) >= len(b) and all(x >= y for x, y in zip(a, b))


def pack_lengths(counts: np.ndarray, capacity: int, max_steps: int = 8_000) -> list[Pattern]:
    """Bins as (lengths in a bin, number of such bins) for counts[length] items of each length.

    The search ends when the incumbent meets the lower bound, when no
    completion is left that could save a bin, or after `max_steps` completed
    patterns; the best packing found is returned. It always holds all items.
    """
    counts = np.array(counts, dtype=np.int64)
    counts[0] = 0
    total = int((counts * np.arange(len(counts))).sum())
    bound = lower_bound(counts, capacity)
    best: list[Pattern] = []
    fewest, steps = None, 0
    waiting: list[tuple[np.ndarray, list[Pattern], int, int, tuple[int, ...] | None]] = [(counts, [], 0, 0, None)]
    while waiting and (fewest is None or (steps < max_steps and fewest > bound)):
        left, done, bins, wasted, chosen = waiting.pop()
        left, done = left.copy(), list(done)
        while True:
            lengths = np.flatnonzero(left)
            if not len(lengths):
                if fewest is None or bins < fewest:
                    best, fewest = done, bins
                break
            if fewest is not None and wasted > (fewest - 1) * capacity - total:
                break
            largest = int(lengths[-1])
            left[largest] -= 1
            if chosen is None:
                options = completions(left, capacity - largest)
                chosen = options[0]
                if len(waiting) < 200:
                    left[largest] += 1
                    waiting.extend((left.copy(), list(done), bins, wasted, o) for o in reversed(options[1:]))
                    left[largest] -= 1
            left[largest] += 1
            pattern = Counter((largest, *chosen))
            repeat = min(int(left[length]) // n for length, n in pattern.items())
            for length, n in pattern.items():
                left[length] -= n * repeat
            done.append(((largest, *chosen), repeat))
            bins += repeat
            wasted += repeat * (capacity - largest - sum(chosen))
            chosen = None
            steps += 1
    return best
