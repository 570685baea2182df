"""Suffix arrays by induced sorting, and common prefixes, on numpy arrays.

The classic algorithm fills the array one entry at a time. Here each step takes as many
entries at once as do not depend on each other, so the work stays linear but runs on arrays.
"""

from __future__ import annotations

import numpy as np


def _classify(text: np.ndarray) -> np.ndarray:
    """True for suffixes smaller than the next one; the last suffix counts as such."""
    step = np.sign(np.diff(text.astype(np.int64)))
    at = np.where(step != 0, np.arange(len(step)), len(step))
    at = np.minimum.accumulate(at[::-1])[::-1]
    return np.append(np.append(step, 1)[at] > 0, True)


def _induce(array: np.ndarray, text: np.ndarray, wanted: np.ndarray, heads: np.ndarray) -> None:
    """From each entry, left to right, put the suffix one before it at the head of its bucket, if ``wanted``."""
    heads, at, size, n = heads.copy(), 0, 1024, len(array)
    while at < n:
        upto = min(at + size, n)
        entries = array[at:upto]
        before = entries - 1
        places = np.flatnonzero(entries > 0)
        places = places[wanted[before[places]]]
        if len(places):
            before = before[places]
            symbols = text[before]
            targets = heads[symbols]
            first = int(targets.min())
            if first < upto:  # entries from there on are only now being filled in
                inside = places < first - at
                before, symbols, targets, upto = before[inside], symbols[inside], targets[inside], first
            order = np.argsort(symbols, kind="stable")
            symbols = symbols[order]
            new = np.flatnonzero(np.concatenate([[True], symbols[1:] != symbols[:-1]]))
            counts = np.diff(np.append(new, len(symbols)))
            array[targets[order] + np.arange(len(symbols)) - np.repeat(new, counts)] = before[order]
            heads[symbols[new]] += counts
        size = size * 2 if upto - at == size else max(64, 2 * (upto - at))
        at = upto


def _sort_from(starts: np.ndarray, text: np.ndarray, smaller: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All suffixes, induced from leftmost-smaller ones given in order."""
    n = len(text)
    array = np.full(n, -1, np.int64)
    symbols = text[starts]
    order = np.argsort(symbols, kind="stable")
    counts = np.bincount(symbols, minlength=len(ends))
    after = np.cumsum(counts)
    array[np.arange(len(starts)) + np.repeat(ends - after, counts)] = starts[order]
    _induce(array, text, ~smaller, np.concatenate([[0], ends[:-1]]))
    array[(array >= 0) & smaller[array]] = -1
    array[0] = n - 1
    _induce(array[::-1], text, smaller, n - ends)
    array[0] = n - 1
    return array


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of ``text`` in sorted order; its last symbol must be 0 and occur only there."""
    text = text.astype(np.int64)
    if len(text) == 1:
        return np.zeros(1, np.int64)
    smaller = _classify(text)
    ends = np.cumsum(np.bincount(text))
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    array = _sort_from(leftmost, text, smaller, ends)
    rank_of = np.full(len(text), -1, np.int64)
    rank_of[leftmost] = np.arange(len(leftmost))
    found = array[rank_of[array] >= 0]
    lengths = np.append(np.diff(leftmost) + 1, 1)[rank_of[found]]
    differs = np.append(True, lengths[1:] != lengths[:-1])
    open_pairs, k = np.flatnonzero(~differs), 0
    while len(open_pairs):
        same = text[found[open_pairs] + k] == text[found[open_pairs - 1] + k]
        differs[open_pairs[~same]] = True
        k += 1
        open_pairs = open_pairs[same]
        open_pairs = open_pairs[lengths[open_pairs] > k]
    names = np.cumsum(differs) - 1
    if names[-1] + 1 < len(found):
        reduced = np.empty(len(found), np.int64)
        reduced[rank_of[found]] = names
        found = leftmost[suffix_array(reduced)]
    return _sort_from(found, text, smaller, ends)


def permuted_common_prefixes(text: np.ndarray, array: np.ndarray, starts: np.ndarray, most: int) -> np.ndarray:
    """For each position, the length its suffix shares with the one sorted before it, up to ``most``.

    From one position to the next the length falls by one, unless the symbols before the two
    suffixes differ; only there, and at ``starts``, suffixes are compared. A length that
    follows from one cut off at ``most`` is right as long as no more than ``most`` minus it
    positions lie between.
    """
    n = len(text)
    previous = np.full(n, -1, np.int64)
    previous[array[1:]] = array[:-1]
    fresh = np.ones(n, bool)
    fresh[1:] = (previous[1:] <= 0) | (text[:-1] != text[previous[1:] - 1])
    fresh[starts] = True
    at = np.flatnonzero(fresh)
    lengths = np.zeros(len(at), np.int64)
    going = np.flatnonzero(previous[at] >= 0)
    wide = np.concatenate([text.astype(np.uint16), np.zeros(4, np.uint16)])
    four = np.ndarray((n + 1,), np.uint64, wide.tobytes(), strides=(2,))
    while len(going):
        a, b = at[going] + lengths[going], previous[at[going]] + lengths[going]
        inside = np.maximum(a, b) + 4 <= n
        same = inside & (four[np.minimum(a, n)] == four[np.minimum(b, n)])
        rest = going[~same]
        for _ in range(4):
            a, b = at[rest] + lengths[rest], previous[at[rest]] + lengths[rest]
            rest = rest[(np.maximum(a, b) < n) & (wide[np.minimum(a, n)] == wide[np.minimum(b, n)])]
            lengths[rest] += 1
        going = going[same]
        lengths[going] += 4
        going = going[lengths[going] < most]
    source = np.cumsum(fresh) - 1
    return np.maximum(lengths[source] - (np.arange(n) - at[source]), 0)
