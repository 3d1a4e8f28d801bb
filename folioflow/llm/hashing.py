"""Hashes of words and of runs of symbols, and the anchors that bring equal passages together.

All hashes are polynomials modulo 2**64, so that the hash of any run of symbols comes from
two prefix sums, whatever stands around it.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
SLICE = 1 << 19
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_SYMBOLS = mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def of(base: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    return of(BASE), of(pow(BASE, -1, 1 << 64))


def _prefix(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Prefix sums of the polynomial, and the inverse powers that shift a difference to 0."""
    power, inverse = _powers(1 << max(16, int(len(symbols)).bit_length()))
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * power[: len(symbols)], out=sums[1:])
    return sums, inverse


def word_spans(buf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word: a run of bytes other than space and 0x09 to 0x0D."""
    word = np.zeros(len(buf) + 2, np.int8)
    word[1:-1] = ~_SPACE[buf]
    edges = np.flatnonzero(np.diff(word))
    return edges[::2], edges[1::2]


def word_hashes(buf: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each word, in slices so that memory does not follow the text's length."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        stop = max(at + 1, int(np.searchsorted(ends, starts[at] + SLICE, "right")))
        lo = starts[at]
        sums, inverse = _prefix(BYTE_SYMBOLS[buf[lo : ends[stop - 1]]])
        s, e = starts[at:stop] - lo, ends[at:stop] - lo
        out[at:stop] = mix((sums[e] - sums[s]) * inverse[s])
        at = stop
    return out


def gram_hashes(symbols: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` symbols."""
    if len(symbols) < size:
        return np.empty(0, np.uint64)
    parts = []
    for lo in range(0, len(symbols) - size + 1, SLICE):
        sums, inverse = _prefix(symbols[lo : lo + SLICE + size - 1])
        parts.append(mix((sums[size:] - sums[:-size]) * inverse[: len(sums) - size]))
    return np.concatenate(parts)


def byte_hashes_at(buf: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """The hash of the ``size`` bytes from each of some ascending starts on, in slices as ``word_hashes``."""
    out = np.empty(len(starts), np.uint64)
    cuts = np.searchsorted(starts, np.arange(0, len(buf) + SLICE, SLICE))
    for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
        if a < b:
            at = starts[a:b] - k * SLICE
            sums, inverse = _prefix(BYTE_SYMBOLS[buf[k * SLICE : (k + 1) * SLICE + size - 1]])
            out[a:b] = mix((sums[at + size] - sums[at]) * inverse[at])
    return out


def _leftmost_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The position of the least value in each run of ``width`` values, the first on ties."""
    low = np.uint64((1 << 20) - 1)
    least = (values & ~low) | np.arange(len(values), dtype=np.uint64)
    span = 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[: span - width], least[width - span :])
    return (least & low).astype(np.int64)


def anchor_runs(symbols: np.ndarray, lengths: np.ndarray, window: int, gram: int):
    """Split the windows of several texts into runs that share an anchor.

    ``symbols`` holds the texts one after another, as hashes or as plain bytes. The anchor of a window is the least
    hash among its grams, so equal windows have equal anchors wherever they stand.
    Returns five arrays with a value for each run: the position of its first window in
    ``symbols``, its number of windows, the anchor's position, the anchor's hash, and the
    hash of all symbols that the run's windows cover.
    """
    bounds = np.cumsum(lengths)
    parts = []
    for lo in range(0, len(symbols) - window + 1, SLICE):
        part = symbols[lo : lo + SLICE + window - 1]
        part = BYTE_SYMBOLS[part] if part.dtype == np.uint8 else part
        sums, inverse = _prefix(part)
        grams = mix((sums[gram:] - sums[:-gram]) * inverse[: len(part) - gram + 1])
        at = _leftmost_minimum(grams, window - gram + 1)
        inner = bounds[(bounds > lo) & (bounds < lo + len(part))] - lo
        across = (inner[:, None] - np.arange(1, window)).ravel()
        at[across[(across >= 0) & (across < len(at))]] = -1
        first = np.concatenate([[0], np.flatnonzero(np.diff(at)) + 1])
        count = np.diff(np.append(first, len(at)))
        good = at[first] >= 0
        first, count = first[good], count[good]
        whole = mix((sums[first + count + window - 1] - sums[first]) * inverse[first])
        parts.append((first + lo, count, at[first] + lo, grams[at[first]], whole))
    if not parts:
        none, no_hash = np.empty(0, np.int64), np.empty(0, np.uint64)
        return none, none, none, no_hash, no_hash
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))
