"""Suffix arrays of byte texts by induced sorting, with whole buckets handled at once.

A suffix is *smaller* if it sorts before the one that starts a byte later.  The
leftmost of each run of smaller suffixes are sorted first; all others follow
from them in two sweeps over the buckets of first bytes.
"""

from __future__ import annotations

import numpy as np


def _smaller(text: np.ndarray) -> np.ndarray:
    """Whether each suffix sorts before its successor; the last one does not."""
    place = np.where(text[:-1] != text[1:], np.arange(len(text) - 1), len(text) - 1)
    turn = np.append(np.minimum.accumulate(place[::-1])[::-1], len(text) - 1)
    rises = np.append(text[:-1] < text[1:], False)
    return rises[turn]


def _induced(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost smaller ones in order."""
    counts = np.bincount(text, minlength=256)
    tails = np.cumsum(counts)
    heads = tails - counts
    array = np.empty(len(text), np.int32)
    first = text[leftmost]
    order = np.argsort(first, kind="stable")
    seeds = leftmost[order]
    seed_ends = np.cumsum(np.bincount(first, minlength=256))
    present = np.flatnonzero(counts)

    filled = heads.copy()

    def larger_before(suffixes):
        before = suffixes[suffixes > 0] - 1
        before = before[~smaller[before]]
        kind = text[before]
        order = np.argsort(kind, kind="stable")
        many = np.bincount(kind, minlength=256)
        shift = filled - (np.cumsum(many) - many)
        array[np.arange(len(before)) + shift[kind[order]]] = before[order]
        filled[:] += many

    array[filled[text[-1]]] = len(text) - 1
    filled[text[-1]] += 1
    for c in present:
        low = heads[c]
        while low < filled[c]:
            low, high = filled[c], low
            larger_before(array[high:low])
        larger_before(seeds[seed_ends[c - 1] if c else 0:seed_ends[c]])

    free = tails.copy()

    def smaller_before(suffixes):
        before = suffixes[suffixes > 0] - 1
        before = before[smaller[before]]
        kind = text[before]
        order = np.argsort(kind, kind="stable")
        many = np.bincount(kind, minlength=256)
        shift = free - 1 + (np.cumsum(many) - many)
        array[shift[kind[order]] - np.arange(len(before))] = before[order]
        free[:] -= many

    for c in present[::-1]:
        high = tails[c]
        while high > free[c]:
            low = free[c]
            smaller_before(array[low:high][::-1].copy())
            high = low
        smaller_before(array[heads[c]:filled[c]][::-1].copy())
    return array


def _sorted_names(names: np.ndarray) -> np.ndarray:
    """Suffix order of a text of names, by ranks over doubling lengths."""
    rank = names.astype(np.int64)
    length, open_ = 1, np.arange(len(names))
    while True:
        after = np.zeros(len(open_), np.int64)
        inside = open_ + length < len(rank)
        after[inside] = rank[open_[inside] + length] + 1
        order = np.lexsort((after, rank[open_]))
        open_, after = open_[order], after[order]
        own = rank[open_]
        new_group = np.concatenate([[True], own[1:] != own[:-1]])
        new = new_group | np.concatenate([[True], after[1:] != after[:-1]])
        place = np.arange(len(open_))
        group = np.maximum.accumulate(np.where(new_group, place, 0))
        rank[open_] = own + np.maximum.accumulate(np.where(new, place, 0)) - group
        single = new & np.append(new[1:], True)
        open_ = open_[~single]
        if not len(open_):
            return np.argsort(rank, kind="stable")
        length *= 2


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start places of the suffixes of a byte array, in lexical order."""
    if len(text) < 2:
        return np.arange(len(text), dtype=np.int32)
    smaller = _smaller(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(leftmost) > 1:
        number = np.full(len(text), -1, np.int32)
        number[leftmost] = np.arange(len(leftmost))
        order = number[_induced(text, smaller, leftmost)]
        order = order[order >= 0]
        # Substrings between neighbouring places are equal if length and bytes are.
        ends = np.append(leftmost[1:] + 1, len(text))
        size = ends - leftmost
        same = size[order[1:]] == size[order[:-1]]
        left, right = leftmost[order[1:]], leftmost[order[:-1]]
        at, reach = np.flatnonzero(same), 0
        while len(at):
            at = at[size[order[1:][at]] > reach]
            differ = text[left[at] + reach] != text[right[at] + reach]
            same[at[differ]] = False
            at, reach = at[~differ], reach + 1
        start = np.concatenate([[True], ~same])
        # A name is the place of its first holder, so names are ranks already.
        names = np.empty(len(leftmost), np.int64)
        names[order] = np.maximum.accumulate(np.where(start, np.arange(len(order)), 0))
        leftmost = leftmost[order if start.all() else _sorted_names(names)]
    return _induced(text, smaller, leftmost)


def repeats_before(text: np.ndarray, array: np.ndarray, size: int) -> np.ndarray:
    """For each place, whether its suffix shares ``size`` bytes with the one sorted before it.

    The prefixes are compared in text order, eight bytes at a time.
    """
    before = np.full(len(text), -1, np.int64)
    before[array[1:]] = array[:-1]
    many = len(text) - size + 1
    same = np.zeros(len(text), dtype=bool)
    if many <= 0:
        return same
    here = np.flatnonzero((before[:many] >= 0) & (before[:many] < many))
    step = 8 if size >= 8 else 1
    words = np.ndarray((len(text) - step + 1,), f"<u{8 if step == 8 else 1}", np.ascontiguousarray(text),
                       strides=(1,))
    for reach in [*range(0, size - step, step), size - step] if step == 8 else range(size):
        here = here[words[here + reach] == words[before[here] + reach]]
    same[here] = True
    return same
