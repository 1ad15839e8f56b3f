"""Words of many texts at once, as 64-bit hashes in numpy arrays."""

from __future__ import annotations

import numpy as np

# Letters and digits form words, A to Z count as a to z, and so does every byte of a non-ASCII character.
_FOLDED = np.zeros(256, dtype=np.uint8)
for _low, _high in ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)):
    _FOLDED[_low : _high + 1] = np.arange(_low, _high + 1)
_FOLDED[0x41:0x5B] = np.arange(0x61, 0x7B)

_BYTE_VALUES = np.random.default_rng(1).integers(1, 2**64, 256, dtype=np.uint64)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the place in ``texts`` that each one comes from.

    A word is a longest run of letters, digits and non-ASCII characters, with A
    to Z lower-cased.  Its hash is a polynomial in its bytes modulo 2**64, so
    equal words have equal hashes in every task.
    """
    data = [text.encode() for text in texts]
    buffer = _FOLDED[np.frombuffer(b"\n".join([*data, b""]), dtype=np.uint8)]
    inside = buffer > 0
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    lengths = ends - starts
    firsts = np.cumsum(lengths) - lengths
    powers = np.cumprod(np.full(lengths.max(), _FACTOR))
    place = np.arange(lengths.sum(), dtype=np.int32) - np.repeat(firsts.astype(np.int32), lengths)
    hashes = np.add.reduceat(_BYTE_VALUES[buffer[inside]] * powers[place], firsts)
    text_ends = np.cumsum([len(x) + 1 for x in data])
    return hashes ^ (hashes >> np.uint64(29)), np.searchsorted(text_ends, starts, side="right")


def batches_of_texts(texts, size: int):
    """Cut a list of texts into lists of about ``size`` characters, each with the place of its first text."""
    start, held = 0, 0
    for i, text in enumerate(texts):
        held += len(text)
        if held >= size:
            yield start, texts[start : i + 1]
            start, held = i + 1, 0
    if start < len(texts):
        yield start, texts[start:]
