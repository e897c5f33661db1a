"""Token hashes of many texts at once, computed on their bytes with numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20
BASE = 0x9E3779B97F4A7C15
_powers: list[np.ndarray] = []


def _byte_classes() -> np.ndarray:
    """Lower-case letters, digits and non-ASCII bytes as they are; 0 for what parts tokens."""
    kept = np.arange(256, dtype=np.uint8)
    kept[ord("A"):ord("Z") + 1] += 32
    letters = [*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]
    kept[[b for b in range(128) if b not in letters]] = 0
    return kept


BYTE_CLASSES = _byte_classes()


def _word_classes() -> np.ndarray:
    """Everything but white space, A-Z in lower case; a zero byte as 0xFF, which no text has."""
    kept = np.arange(256, dtype=np.uint8)
    kept[ord("A"):ord("Z") + 1] += 32
    kept[0] = 0xFF
    kept[[0x20, *range(0x09, 0x0E)]] = 0
    return kept


WORD_CLASSES = _word_classes()


def _power(n: int) -> np.ndarray:
    """The first ``n`` powers of BASE modulo 2^64."""
    if not _powers or len(_powers[0]) < n:
        steps = np.full(n, BASE, np.uint64)
        steps[0] = 1
        _powers[:] = [np.multiply.accumulate(steps)]
    return _powers[0][:n]


def _hash_block(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each token of a byte array whose last byte parts tokens."""
    inside = data != 0
    before = np.concatenate(([False], inside[:-1]))
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(~inside & before)
    if not len(starts):
        return starts, np.empty(0, np.uint64)
    lengths = ends - starts
    data = data[inside]
    firsts = np.cumsum(lengths) - lengths
    place = np.arange(len(data)) - np.repeat(firsts, lengths)
    terms = data * _power(int(lengths.max()))[place]
    hashes = np.add.reduceat(terms, firsts) + lengths.astype(np.uint64)
    return starts, (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def token_hashes(texts: pa.Array, classes: np.ndarray = BYTE_CLASSES) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every token of every text, in order.

    Tokens are runs of bytes that ``classes`` keeps: letters, digits and non-ASCII
    characters by default, with A-Z in lower case.
    Long texts are worked on in blocks cut between tokens; NULL texts have none.
    """
    encoded = [t.encode() if t else b"" for t in texts.to_pylist()]
    first = np.cumsum([0] + [len(t) + 1 for t in encoded])
    data = classes[np.frombuffer(b"\n".join(encoded) + b"\n", np.uint8)]
    starts, hashes, at = [], [], 0
    while at < len(data):
        end = min(at + BLOCK, len(data))
        while data[end - 1]:
            end += 1
        s, h = _hash_block(data[at:end])
        starts.append(s + at)
        hashes.append(h)
        at = end
    begins = np.concatenate(starts) if starts else np.empty(0, np.int64)
    return np.searchsorted(first, begins, "right") - 1, np.concatenate(hashes) if hashes else np.empty(0, np.uint64)
