"""Sorting the suffixes of a text in two stages, with numpy.

A suffix that is smaller than the one after it is sorted directly.  All others
follow: scanned in order, each sorted suffix puts the one that starts a
character earlier at the next free place of its bucket.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions in the order of the suffixes' first ``depth`` bytes.

    ``text`` holds bytes; zero marks an end and sorts first.  ``depth`` zeros
    must follow the text, and those positions are left out.
    """
    size = len(text) - depth + 1  # the first closing zero leads to what stands before it
    change = np.r_[np.flatnonzero(text[1:] != text[:-1]) + 1, len(text) - 1]
    after = text[change[np.searchsorted(change, np.arange(size), side="right")]]
    direct = (after > text[:size]) | (text[:size] == 0)
    own = np.flatnonzero(direct)
    keys = np.ascontiguousarray(sliding_window_view(text, depth)[own]).view(f"S{depth}").ravel()
    own = own[np.argsort(keys, kind="stable")]
    del keys
    first = text[own]
    waiting: dict[int, list[np.ndarray]] = {int(c): [] for c in np.unique(text[:size])}
    done = []
    for c in waiting:
        found = waiting[c]
        at = 0
        while at < len(found):  # suffixes of one repeated character lead to each other
            before = found[at] - 1
            before = before[before >= 0]
            before = before[(text[before] == c) & ~direct[before]]
            if len(before):
                found.append(before)
            at += 1
        block = np.concatenate([*found, own[np.searchsorted(first, c):np.searchsorted(first, c, side="right")]])
        done.append(block)
        before = block - 1
        before = before[before >= 0]
        before = before[~direct[before] & (text[before] > c)]
        start = text[before]
        order = np.argsort(start, kind="stable")
        for part in np.split(before[order], np.flatnonzero(np.diff(start[order])) + 1):
            if len(part):
                waiting[int(text[part[0]])].append(part)
    order = np.concatenate(done)
    return order[order < size - 1]


def repeated_starts(text: np.ndarray, length: int) -> np.ndarray:
    """Mark the positions whose next ``length`` bytes, without an end, occur elsewhere too."""
    order = suffix_array(text, length)
    marked = np.zeros(len(text) - length, bool)
    windows = sliding_window_view(text, length)
    for i in range(0, len(order) - 1, 1 << 16):
        a, b = order[i:i + (1 << 16)], order[i + 1:i + 1 + (1 << 16)]
        a = a[:len(b)]
        same = (windows[a] == windows[b]).all(1)
        marked[a[same]] = marked[b[same]] = True
    ends = np.r_[0, np.cumsum(text == 0)]
    return marked & (ends[length:len(text)] == ends[:len(text) - length])
