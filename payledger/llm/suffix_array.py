"""Suffix arrays by induced sorting, one byte value at a time, and the common prefixes of neighbours."""

from __future__ import annotations

import numpy as np

from payledger.llm.fm_index import suffix_order
from payledger.llm.words import prefix_hash


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix sorts before the one that follows it; the last one does."""
    n = len(text)
    changes = np.append(text[:-1] != text[1:], True)
    upcoming = np.where(changes, np.arange(n), n)
    upcoming = np.minimum.accumulate(upcoming[::-1])[::-1]  # the end of each run of equal values
    return np.append(text, -1)[upcoming + 1] > text[upcoming] if n else changes[:0]


def _induce(text: np.ndarray, small: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """Order all suffixes from ``leftmost``, the ordered leftmost-smaller ones.

    First from left to right for the suffixes larger than their successor, then from right to left for
    the smaller ones. All suffixes in one bucket's frontier send their predecessors on together.
    """
    sizes = np.bincount(text)
    text = text.astype(np.uint16)  # short values are sorted by radix
    first = np.concatenate([[0], np.cumsum(sizes)])
    order = np.full(len(text), -1, np.int64)
    seeds = leftmost[np.argsort(text[leftmost], kind="stable")]
    seed_first = np.searchsorted(text[seeds], np.arange(len(sizes) + 1))

    def send(to: np.ndarray, pointer: np.ndarray, step: int) -> None:
        value = text[to]
        by = np.argsort(value, kind="stable")
        value, to = value[by], to[by]
        opens = np.flatnonzero(np.append(True, value[1:] != value[:-1])[: len(value)])
        counts = np.diff(np.append(opens, len(value)))
        place = np.arange(len(value)) - np.repeat(opens, counts)
        order[pointer[value] + step * place] = to
        pointer[value[opens]] += step * counts

    head = first[:-1].copy()
    for value in range(len(sizes)):
        at = first[value]
        while at < head[value]:
            frontier, at = order[at : head[value]], head[value]
            before = frontier[frontier > 0] - 1
            send(before[~small[before]], head, 1)
        before = seeds[seed_first[value] : seed_first[value + 1]] - 1
        send(before[before >= 0], head, 1)
    tail = first[1:] - 1
    for value in range(len(sizes) - 1, -1, -1):
        at = first[value + 1] - 1
        while at > tail[value]:
            frontier, at = order[tail[value] + 1 : at + 1][::-1], tail[value]
            before = frontier[frontier > 0] - 1
            send(before[small[before]], tail, -1)
        larger = order[first[value] : head[value]][::-1]
        before = larger[larger > 0] - 1
        send(before[small[before]], tail, -1)
    return order


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of ``text`` in order. The last value must be 0 and the only 0."""
    small = _smaller_than_next(text)
    small[-1] = True
    leftmost = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if len(leftmost) < 2:
        return _finish(text, small, leftmost)
    # A first round orders the stretches between leftmost-smaller positions; equal stretches share a name.
    rough = _finish(text, small, leftmost)
    is_leftmost = np.zeros(len(text), bool)
    is_leftmost[leftmost] = True
    ordered = rough[is_leftmost[rough]]
    number = np.searchsorted(leftmost, ordered)
    end = np.append(leftmost[1:], len(text) - 1)[number] + 1
    key = prefix_hash(text)(ordered, end - ordered)
    names = np.zeros(len(leftmost), np.int64)
    names[number] = np.cumsum(np.append(0, (key[1:] != key[:-1]) | (np.diff(end - ordered) != 0)))
    return _finish(text, small, leftmost[suffix_order(names)])


def _finish(text: np.ndarray, small: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    order = _induce(text, small, leftmost)
    order[0] = len(text) - 1
    return order


def permuted_prefixes(text: np.ndarray, order: np.ndarray, least: int, most: int) -> np.ndarray:
    """Per position, the length it has in common with the suffix sorted just before it.

    Lengths under ``least`` are given as 0, those over ``most`` as ``most``.
    """
    before = np.full(len(text), -1, np.int64)
    before[order[1:]] = order[:-1]
    key = prefix_hash(text)
    here = np.flatnonzero((before >= 0) & (np.maximum(np.arange(len(text)), before) + least <= len(text)))
    here = here[key(here, least) == key(before[here], least)]
    there, same = before[here], np.full(len(here), least)
    step = 1 << (most - least).bit_length() >> 1
    while step:
        fits = np.maximum(here, there) + same + step <= len(text)
        fits[fits] = key(here[fits] + same[fits], step) == key(there[fits] + same[fits], step)
        same[fits] += step
        step >>= 1
    out = np.zeros(len(text), np.int64)
    out[here] = np.minimum(same, most)
    return out
