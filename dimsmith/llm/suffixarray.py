"""Suffix arrays of byte strings by induced sorting, in whole-array steps.

A suffix is *smaller* if it precedes the suffix at the next position, else
*larger*. Sorting the leftmost smaller ones induces the order of all others:
every bucket of a first byte is completed from the buckets before it (for
larger suffixes) or behind it (for smaller ones). A bucket's entries are
placed together, so the number of steps depends on the byte values and on the
longest run of one byte, not on the length.
"""

from __future__ import annotations

import numpy as np

from dimsmith.llm.textkernel import CODES, PrefixHash


def _smaller(text: np.ndarray) -> np.ndarray:
    """Whether each suffix precedes the next; the last one never does."""
    step = np.sign(np.diff(text.astype(np.int16)))
    step = np.append(step, -1)  # the empty suffix precedes every other
    # Equal bytes take the answer of the next change.
    at = np.where(step != 0, np.arange(len(text)), len(text))
    return step[np.minimum.accumulate(at[::-1])[::-1]] > 0


def _by_byte(text: np.ndarray, at: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Positions split by their byte, their order kept."""
    byte = text[at]
    order = np.argsort(byte, kind="stable")
    byte, at = byte[order], at[order]
    first = np.flatnonzero(np.append(True, byte[1:] != byte[:-1])) if len(byte) else []
    return [(int(byte[i]), at[i:j]) for i, j in zip(first, np.append(first[1:], len(byte)))]


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> tuple[list, list]:
    """Complete all buckets from the sorted leftmost smaller suffixes.

    Returns the larger suffixes of each bucket in order, and the smaller ones
    in reverse order.
    """
    start = dict(_by_byte(text, seeds))
    larger: list[list[np.ndarray]] = [[] for _ in range(256)]
    lesser: list[list[np.ndarray]] = [[] for _ in range(256)]

    def place(buckets: list, kind: bool, found: np.ndarray) -> None:
        before = found[found > 0] - 1
        for byte, part in _by_byte(text, before[smaller[before] == kind]):
            buckets[byte].append(part)

    larger[int(text[-1])].append(np.array([len(text) - 1], seeds.dtype))
    for byte in range(256):
        done = 0
        while done < len(larger[byte]):  # a run of one byte adds to its own bucket
            part = np.concatenate(larger[byte][done:])
            done = len(larger[byte])
            place(larger, False, part)
        if byte in start:
            place(larger, False, start[byte])
    for byte in range(255, -1, -1):
        done = 0
        while done < len(lesser[byte]):
            part = np.concatenate(lesser[byte][done:])
            done = len(lesser[byte])
            place(lesser, True, part)
        if larger[byte]:
            place(lesser, True, np.concatenate(larger[byte])[::-1])
    return larger, lesser


def _sort_names(names: np.ndarray, depth: int) -> np.ndarray:
    """Order the suffixes of a string of dense integers by their first
    ``depth`` items, or more. Each round doubles what is compared, and sorts
    only those that are still tied."""
    n = len(names)
    order = np.argsort(names, kind="stable")
    tied, reach = np.arange(n), 1  # places in ``order``
    rank = np.full(2 * n, -1, np.int64)
    value = names[order]
    while True:
        new = np.append(True, value[1:] != value[:-1])
        first = np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))
        rank[order[tied]] = tied[first]  # equal items share their first place
        alone = new & np.append(new[1:], True)
        tied = tied[~alone]
        if not len(tied) or reach >= min(depth, n):
            return order
        at = order[tied]
        value = rank[at] * (n + 1) + rank[at + reach] + 1
        again = np.argsort(value, kind="stable")
        order[tied], value = at[again], value[again]
        reach *= 2


def suffix_array(text: np.ndarray, depth: int | None = None) -> np.ndarray:
    """The positions of a byte array in the order of their suffixes.

    With ``depth``, suffixes that agree in so many bytes may stand in any
    order, next to each other.
    """
    n = len(text)
    if n < 2:
        return np.arange(n)
    smaller = _smaller(text)
    left = (np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1).astype(np.int32 if n < 1 << 31 else np.int64)
    if len(left) > 1:
        # Induction from unsorted seeds sorts them up to the next seed.
        _, lesser = _induce(text, smaller, left)
        is_left = np.zeros(n, bool)
        is_left[left] = True
        sorted_left = np.concatenate([p[is_left[p]] for b in lesser for p in reversed([x[::-1] for x in b])])
        end = np.append(left[1:] + 1, n)
        index = np.searchsorted(left, sorted_left)
        piece = PrefixHash(CODES[text]).ranges(left, end)[index]
        size = (end - left)[index]
        new = np.append(0, np.cumsum((piece[1:] != piece[:-1]) | (size[1:] != size[:-1])))
        if new[-1] < len(left) - 1:
            names = np.empty(len(left), np.int64)
            names[index] = new
            sorted_left = left[_sort_names(names, (depth or n) // 2 + 2)]
        left = sorted_left
    larger, lesser = _induce(text, smaller, left)
    out = []
    for more, less in zip(larger, lesser):
        out += more
        out += [p[::-1] for p in reversed(less)]
    return np.concatenate(out)


def common_prefix_reaches(text: np.ndarray, order: np.ndarray, size: int) -> np.ndarray:
    """Whether each suffix in ``order`` shares its first ``size`` bytes with
    the one before it. Compared in text order, eight bytes at a time, and
    only as long as they agree; every suffix must have ``size`` bytes."""
    previous = np.full(len(text), -1, np.int64)
    previous[order[1:]] = order[:-1]
    at = np.flatnonzero(previous >= 0)
    before = previous[at]
    width = 8 if size >= 8 else 1
    padded = np.append(text, np.zeros(8, np.uint8))
    words = np.ndarray(len(text), f"u{width}", padded, strides=(1,))
    for k in [*range(0, size - width, width), size - width]:
        same = words[at + k] == words[before + k]
        at, before = at[same], before[same]
    shared = np.zeros(len(text), bool)
    shared[at] = True
    return shared[order]
