"""Word shingles of whole texts as 64-bit hashes, computed with numpy for a batch of texts.

A word is a maximal run of bytes other than ASCII white space (0x20, 0x09-0x0D), with A-Z
lower-cased. A text's set holds its distinct runs of ``width`` consecutive words; a text
with fewer words has one element, the whole sequence; a text without words has none.
Two different shingles share a hash with a probability of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_SPACE = np.array([0x20, *range(0x09, 0x0E)])
_BASE = 0x9E3779B97F4A7C13  # odd, 3 modulo 8: its powers repeat as late as possible
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_SEEDS = np.random.default_rng(20240229)
_BYTE_VALUE = _SEEDS.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUE[ord("A") : ord("Z") + 1] = _BYTE_VALUE[ord("a") : ord("z") + 1]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[_SPACE] = True
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n - 1) modulo 2**64, kept for the next batch."""
    kept = _POWERS.get(base)
    if kept is None or len(kept) < n:
        kept = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        kept[0] = 1
        kept = _POWERS[base] = np.multiply.accumulate(kept)
    return kept[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit over the output."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of the texts, in order, and where each text's words begin
    (one entry more than there are texts)."""
    data = np.frombuffer(b"\n".join([b"", *texts, b""]), dtype=np.uint8)
    space = _IS_SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    values = _BYTE_VALUE[data]
    values *= _powers(_BASE, len(data))
    sums = np.cumsum(values, dtype=np.uint64)
    hashes = (sums[ends - 1] - sums[starts - 1]) * _powers(_BASE_INVERSE, len(data))[starts]
    lengths = np.fromiter((len(t) + 1 for t in texts), dtype=np.int64, count=len(texts))
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    return mix(hashes + (ends - starts).astype(np.uint64)), np.searchsorted(starts, bounds)


def shingle_sets(texts: list[bytes], width: int = 5) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its shingles."""
    words, bounds = word_hashes(texts)
    salts = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    windows = max(0, len(words) - width + 1)
    joined = np.zeros(windows, dtype=np.uint64)
    for i in range(width):
        joined += words[i : i + windows] * salts[i]
    joined = mix(joined)
    for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if last - first >= width:
            found = np.sort(joined[first : last - width + 1])
            if len(found) > 1:
                found = found[np.concatenate([[True], found[1:] != found[:-1]])]
            yield found
        elif last > first:
            n = last - first
            yield mix((words[first:last] * salts[:n]).sum(keepdims=True, dtype=np.uint64) + np.uint64(n))
        else:
            yield np.zeros(0, dtype=np.uint64)
