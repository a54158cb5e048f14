"""Array helpers over Arrow text columns: words, rolling hashes, minimizers.

Texts are handled as slabs: the UTF-8 bytes of consecutive documents in one
array, with the offsets where each document begins. A hash of a stretch of
bytes or words comes from one running sum, so every window of a slab is hashed
at once. Arithmetic is modulo 2**64 throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLANKS = np.array([0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
SLAB_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_IN_WORD = np.ones(256, bool)
_IN_WORD[BLANKS] = False
_AS_IS = np.arange(256, dtype=np.uint8)
FOLDED = _AS_IS.copy()
FOLDED[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_FOLDED_CODES = _CODES[FOLDED]


class _Powers:
    """Powers of the hash base and of its inverse, grown as texts need them."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * SLAB_BYTES)
            made = []
            for base in (_BASE, pow(_BASE, -1, 1 << 64)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                made.append(np.cumprod(steps))
            self.up, self.down = made
        return self.up[:n], self.down[:n]


_powers = _Powers()


def slabs(texts: pa.Array, size: int = SLAB_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of rows of about ``size`` bytes; null is empty."""
    if texts.null_count:
        texts = texts.fill_null("" if not pa.types.is_binary(texts.type) else b"")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    kind = np.int64 if wide else np.int32
    n = len(texts)
    if not n:
        return
    at = np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + n + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    i = 0
    while i < n:
        j = min(n, max(i + 1, int(np.searchsorted(at, at[i] + size, "right")) - 1))
        yield i, data[at[i] : at[j]], at[i : j + 1] - at[i]
        i = j


def words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray = _IN_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words (runs without ASCII white space) and each document's first word.

    ``in_word`` says for each byte value whether it belongs to a word.
    """
    inside = in_word[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    full = offsets[1:] > offsets[:-1]
    before[offsets[:-1][full]] = False
    after[offsets[1:][full] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, offsets)


def running(values: np.ndarray) -> np.ndarray:
    """The running sum from which ``stretch`` takes hashes."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(len(values))[0], out=sums[1:])
    return sums


def stretch(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of values[start:end] for pairs of positions."""
    return mix((sums[ends] - sums[starts]) * _powers(len(sums))[1][starts])


def every(sums: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all windows of ``length`` values, by start."""
    n = max(0, len(sums) - length)
    return mix((sums[length:] - sums[:n]) * _powers(len(sums))[1][:n])


def byte_codes(data: np.ndarray, fold_case: bool = False) -> np.ndarray:
    return (_FOLDED_CODES if fold_case else _CODES)[data]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of every word; ``fold_case`` reads A-Z as a-z."""
    return stretch(running(byte_codes(data, fold_case)), starts, ends)


def lowest(hashes: np.ndarray, span: int) -> np.ndarray:
    """For every start, the position of the lowest hash among the next ``span``; the first of equals."""
    n = len(hashes)
    bits = max(1, n.bit_length())
    low = np.uint64((1 << bits) - 1)
    best = (hashes & ~low) | np.arange(n, dtype=np.uint64)
    width = 1
    while 2 * width <= span:
        best = np.minimum(best[: len(best) - width], best[width:])
        width *= 2
    if width < span:
        best = np.minimum(best[: len(best) - (span - width)], best[span - width :])
    return (best & low).astype(np.int64)


def owned_runs(
    hashes: np.ndarray, span: int, offsets: np.ndarray, length: int, split: int | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group the windows of ``length`` values by the lowest hash inside them.

    The choice depends on a window's content alone, so equal windows choose
    the same place. Returns document, first window, number of windows and the
    chosen position for each run of consecutive windows that chose alike;
    windows never cross a document. ``split`` cuts runs where the chosen
    position is further than that from the window's start.
    """
    room = np.maximum(0, np.diff(offsets) - length + 1)
    keep = np.flatnonzero(room)
    if not len(keep):
        none = np.zeros(0, np.int64)
        return none, none, none, none
    first = offsets[:-1][keep]
    count = room[keep]
    begins = np.cumsum(count) - count
    starts = np.repeat(first - begins, count) + np.arange(count.sum())
    chosen = lowest(hashes, span)[starts]
    new = np.ones(len(starts), bool)
    new[1:] = chosen[1:] != chosen[:-1]
    if split is not None:
        far = chosen - starts > split
        new[1:] |= far[1:] != far[:-1]
    new[begins] = True
    at = np.flatnonzero(new)
    size = np.diff(np.append(at, len(starts)))
    return np.repeat(keep, count)[at], starts[at], size, chosen[at]
