"""Sets of word-shingle hashes, computed for many texts at once with numpy.

A word is a run of bytes other than the ASCII white space (space, tab, line
feed, vertical tab, form feed, carriage return); A-Z count as a-z.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

# Bytes hashed at a time; longer texts are taken in pieces cut at white space.
PIECE = 1 << 20

_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_BREAK = re.compile(rb"[ \t-\r]")
_LOWER = bytes(range(256)).lower()
_BASE = 0x9E3779B97F4A7C13


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a multiply-and-shift finaliser)."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x7FB5D329728EA185)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


_BYTE = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_tables: dict[str, np.ndarray] = {}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    if "up" not in _tables or len(_tables["up"]) < size:
        _tables["up"] = _powers(_BASE, max(size, PIECE * 2))
        _tables["down"] = _powers(pow(_BASE, -1, 1 << 64), max(size, PIECE * 2))
    return _tables["up"], _tables["down"]


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word of ``text``."""
    letters = np.frombuffer(text, np.uint8)
    up, down = _power_tables(len(text) + 1)
    edge = np.flatnonzero(np.diff(_SPACE[letters], prepend=True, append=True))
    start, end = edge[::2], edge[1::2]
    total = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(_BYTE[letters] * up[: len(text)], out=total[1:])
    return start, mixed((total[end] - total[start]) * down[start])


def text_groups(texts: list[bytes]) -> Iterator[list[bytes]]:
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > PIECE:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text) + 1
    if group:
        yield group


def _long_text(text: bytes) -> np.ndarray:
    parts, at = [], 0
    while at < len(text):
        cut = _BREAK.search(text, at + PIECE)
        end = cut.start() if cut else len(text)
        parts.append(word_hashes(text[at:end])[1])
        at = end
    return np.concatenate(parts)


def shingle_sets(texts: list[str | None], words: int) -> Iterator[list[np.ndarray]]:
    """Sorted distinct shingle hashes of each text, in lists of neighbouring texts.

    A text with fewer than ``words`` words has one shingle, all its words; a
    null text or one without words has none.
    """
    factors = _powers(0xD6E8FEB86659FD93, words + 1)[1:]
    raw = [b"" if t is None else t.encode("utf-8", "replace").translate(_LOWER) for t in texts]
    for group in text_groups(raw):
        if len(group) == 1 and len(group[0]) > PIECE:
            hashes = _long_text(group[0])
            bounds = np.array([0, len(hashes)])
        else:
            start, hashes = word_hashes(b" ".join(group))
            ends = np.cumsum([len(t) + 1 for t in group])
            bounds = np.concatenate(([0], np.searchsorted(start, ends)))
        width = max(len(hashes) - words + 1, 0)
        joined = np.zeros(width, np.uint64)
        for i, factor in enumerate(factors):
            joined += hashes[i : i + width] * factor
        joined = mixed(joined)
        sets = []
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            if b - a >= words:
                sets.append(np.unique(joined[a : b - words + 1]))
            elif b > a:
                own = (hashes[a:b] * factors[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
                sets.append(mixed(np.array([own])))
            else:
                sets.append(np.zeros(0, np.uint64))
        yield sets
