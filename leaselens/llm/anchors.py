"""Meeting points for equal windows of long sequences.

Two windows with the same content must meet in one task before they can be compared, but a key for every
window would multiply the corpus.  So each window names an anchor: the leftmost of its short grams that have the
smallest hash.  That depends on the content alone, so equal windows name equal grams, and since neighbouring
windows mostly name the same one, a run of windows needs a single key.
"""

from __future__ import annotations

import functools

import numpy as np

from leaselens.llm.words import mix

PIECE = 1 << 20


def gram_size(window: int) -> int:
    """Length of the grams that serve as anchors: the largest power of two up to a third of the window."""
    return 1 << max((window // 3).bit_length() - 1, 0)


def gram_hashes(symbols: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` (a power of two) symbols, each hash made of those of its halves."""
    width, factor = 1, 0x9E3779B97F4A7C15
    while width < size:
        symbols = symbols[:-width] * np.uint64(factor) + symbols[width:]
        width, factor = 2 * width, factor * 0xD1342543DE82EF95 % (1 << 64)
    return mix(symbols)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def equal_neighbours(symbols: np.ndarray, start: np.ndarray, n: np.ndarray, alike: np.ndarray, window: int) -> np.ndarray:
    """Whether each run but the first holds the same symbols as the run before it, for those that ``alike`` marks as possible."""
    same = np.zeros(len(start), bool)
    edges = np.flatnonzero(np.diff(np.r_[False, alike, False].astype(np.int8)))
    for begin, end in zip(edges[::2], edges[1::2], strict=True):
        # The runs from begin - 1 to end - 1 follow each other at one distance, so they are compared with the text moved by it.
        low, step = start[begin - 1], n[begin]
        part = symbols[low:start[end - 1] + step - 1 + window]
        apart = np.r_[0, np.cumsum(part[step:] != part[:-step])]
        at = start[begin:end] - step - low
        same[begin:end] = apart[at + step - 1 + window] == apart[at]
    return same


@functools.cache
def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def range_hashes(symbols: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the symbols in each range; equal symbols have equal hashes wherever they lie."""
    base, size = 0x9E3779B97F4A7C15, 1 << len(symbols).bit_length()
    sums = np.r_[np.uint64(0), np.cumsum(symbols * _powers(base, size)[:len(symbols)])]
    return mix((sums[end] - sums[begin]) * _powers(pow(base, -1, 1 << 64), size)[begin])


def anchor_runs(symbols: np.ndarray, lengths: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one anchor, over sequences that lie on end in ``symbols``.

    Returns, for each run, the number of its sequence, the place of its first window there, the number of
    windows, the hash of the anchor, the hash of all symbols in its windows, and how many times the run follows itself: text
    that repeats every few symbols would have a run for each repetition, so equal neighbours are one.  Sequences shorter than ``window`` have none.
    """
    gram = gram_size(window)
    ends = np.cumsum(lengths)
    found = []
    owners = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    low = np.uint64((1 << 22) - 1)
    for at in range(0, max(len(symbols) - window + 1, 0), PIECE):
        hashes = gram_hashes(symbols[at:at + PIECE + window - 1], gram)
        places = np.arange(len(hashes), dtype=np.uint64)
        anchor = (sliding_minimum((hashes & ~low) | places, window - gram + 1) & low).astype(np.int64)
        start = at + np.arange(len(anchor))
        owner = owners[at:at + len(anchor)]
        inside = start + window <= ends[owner]
        first = np.flatnonzero(inside & np.r_[True, (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])])
        # Only the last windows of a sequence reach beyond it, so a run ends with the next run or at its sequence's last window.
        stop = np.minimum(np.r_[start[first[1:]], start[-1] + 1] if len(first) else first, ends[owner[first]] - window + 1)
        begin, n, h, own = start[first], stop - start[first], hashes[anchor[first]].view(np.int64), owner[first]
        alike = np.r_[False, (h[1:] == h[:-1]) & (n[1:] == n[:-1]) & (own[1:] == own[:-1])][:len(h)]
        lead = np.flatnonzero(~equal_neighbours(symbols, begin, n, alike, window))
        begin, n, own = begin[lead], n[lead], own[lead]
        c = range_hashes(symbols[at:at + PIECE + window - 1], begin - at, begin - at + n - 1 + window).view(np.int64)
        found.append((own, begin - (ends - lengths)[own], n, h[lead], c, np.diff(np.r_[lead, len(h)])))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 6
