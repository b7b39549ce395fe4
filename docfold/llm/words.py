"""Words of many texts at once, as NumPy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return: what ``bytes.split()`` gives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
BASE = 0x9E3779B97F4A7C15
STEP = np.uint64(0xD6E8FEB86659FD93)
_powers: dict[str, np.ndarray] = {}


def blocks(texts: list[bytes], max_bytes: int = 1 << 21) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``max_bytes`` together; a longer text is a range of its own."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > max_bytes:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE ** i and its inverse modulo 2 ** 64, for i below ``size``."""
    if not _powers or len(_powers["up"]) < size:
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            steps = np.full(max(size, 1 << 21), base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"][:size], _powers["down"][:size]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of the hashes over all others."""
    h = h ^ (h >> np.uint64(32))
    h = h * STEP
    h = h ^ (h >> np.uint64(29))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


class Words:
    """Where the words of some texts are: byte ranges, and each word's text.

    ``start`` and ``end`` index ``data``; ``text`` is the number of each word's
    text, ``first`` and ``count`` the words of each text.
    """

    def __init__(self, texts: list[bytes]):
        self.data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        self.text_start = np.cumsum(sizes) - sizes
        space = np.concatenate([[True], IS_SPACE[self.data]])
        edges = np.flatnonzero(space[1:] != space[:-1])
        self.start, self.end = edges[0::2], edges[1::2]
        self.text = np.searchsorted(self.text_start, self.start, "right") - 1
        self.count = np.bincount(self.text, minlength=len(texts)).astype(np.int64)
        self.first = np.cumsum(self.count) - self.count

    def numbers(self) -> np.ndarray:
        """A number for each word, from 0: equal words have the same one, different words never."""
        words = self.data.tobytes().split()
        known = {word: i for i, word in enumerate(dict.fromkeys(words))}
        return np.fromiter(map(known.__getitem__, words), np.int64, len(words))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes. Different words may share one, so compare the words where it matters."""
        up, down = _power_tables(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
        return mix((sums[self.end] - sums[self.start]) * down[self.start])

    def windows(self, size: int) -> np.ndarray:
        """The first words of all windows of ``size`` words that lie in one text."""
        at = np.arange(max(0, len(self.start) - size + 1))
        return at[self.text[at] == self.text[at + size - 1]]


def sequence_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive words, by the position of the first."""
    n = max(0, len(word_hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * STEP + word_hashes[k : k + n]
    return mix(out)
