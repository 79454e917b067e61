"""Hashes of the words of many texts at once, and of their five-word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLOCK = 1 << 20
BASE = 0x9E3779B97F4A7C15
IS_WORD = np.zeros(256, bool)
for _range in (b"0123456789", b"abcdefghijklmnopqrstuvwxyz", bytes(range(128, 256))):
    IS_WORD[list(_range)] = True
_powers: dict[str, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads each 64-bit value over all bits, one to one."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n-1 of the base, and of its inverse, modulo 2**64."""
    if len(_powers.get("up", ())) < n:
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"][:n], _powers["down"][:n]


def hashed(buffer: bytes, heads: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word of lower-cased UTF-8, a block of whole words at a time.

    After each word come the hashes of its first `heads` bytes, under the same start.
    """
    data, starts, hashes, lo = np.frombuffer(buffer, np.uint8), [], [], 0
    while lo < len(data):
        hi = lo + BLOCK
        while hi < len(data) and (gap := np.flatnonzero(~IS_WORD[data[hi : hi + BLOCK]])).size == 0:
            hi += BLOCK
        hi = min(len(data), hi + int(gap[0]) + 1) if hi < len(data) else len(data)
        part = data[lo:hi]
        edges = np.flatnonzero(np.diff(IS_WORD[part].astype(np.int8), prepend=0, append=0))
        first, end = edges[::2], edges[1::2]
        up, down = powers(len(part) + 1)
        sums = np.concatenate(([np.uint64(0)], np.cumsum((part.astype(np.uint64) + np.uint64(1)) * up[:-1])))
        ends = np.stack([end, *(np.minimum(first + n, end) for n in heads)], axis=1)
        starts.append(np.repeat(first + lo, 1 + len(heads)))
        hashes.append(mix((sums[ends] - sums[first, None]) * down[first, None]).ravel())
        lo = hi
    if not starts:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    return np.concatenate(starts), np.concatenate(hashes)


def word_hashes(texts: list[str | None], heads: tuple[int, ...] = (), chars: int = 4 << 20) -> Iterator[np.ndarray]:
    """For each text the hashes of its words, in order; none for null. Words are lower-cased runs
    of ASCII letters, digits and characters beyond ASCII. `heads` adds their beginnings. Works on about `chars` characters at once."""
    at = 0
    while at < len(texts):
        group, held = [], 0
        while at < len(texts) and (not group or held + len(texts[at] or "") <= chars):
            group.append((texts[at] or "").lower().encode("utf-8", "replace"))
            held += len(texts[at] or "")
            at += 1
        starts, hashes = hashed(b"\n".join(group) + b"\n", heads)
        ends = np.cumsum([len(g) + 1 for g in group])
        yield from np.split(hashes, np.searchsorted(starts, ends)[:-1])


def shingles(words: np.ndarray, size: int = 5) -> np.ndarray:
    """The distinct hashes of all runs of `size` words; a shorter text is one shingle."""
    size = min(size, len(words))
    if not size:
        return words
    out = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        out = out * np.uint64(BASE) + words[k : k + len(out)]
    return np.unique(mix(out))
