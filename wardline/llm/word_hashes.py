"""Words and word n-grams of many texts as arrays of 64-bit hashes.

The texts of one Arrow column lie end to end in one buffer. Word borders and
word hashes are found for the whole buffer at once, so the cost per word is a
few array steps instead of Python calls. White space is the space and the
characters 0x09 to 0x0D; everything else belongs to a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1
CHUNK_BYTES = 1 << 21


@lru_cache(maxsize=4)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd base and of its inverse modulo 2**64."""
    forward = np.full(count, BASE, np.uint64)
    backward = np.full(count, pow(BASE, -1, 1 << 64), np.uint64)
    forward[0] = backward[0] = 1
    return np.multiply.accumulate(forward), np.multiply.accumulate(backward)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit values evenly over their range, one to one."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: Class of each byte: 0 white space, 1 letters, digits and all beyond ASCII, 2 other signs.
CLASSES = np.array([0 if b == 0x20 or 0x09 <= b <= 0x0D else 1 if b > 127 or chr(b).isalnum() else 2
                    for b in range(256)], np.uint8)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array and its offsets; a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8), offsets


def chunks(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of whole texts of about ``size`` bytes; a longer text stands alone."""
    start = 0
    while start < len(offsets) - 1:
        end = int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        end = max(end, start + 1)
        yield start, end
        start = end


def hashed_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the parts ``data[start:end]``."""
    forward, backward = _powers(1 << max(CHUNK_BYTES, len(data)).bit_length())
    total = np.zeros(len(data) + 1, np.uint64)
    letters = data.astype(np.uint64) + np.uint64(1)
    np.cumsum(letters * forward[: len(data)], out=total[1:])
    return mixed((total[ends] - total[starts]) * backward[starts])


def hashed_words(data: np.ndarray, offsets: np.ndarray, lower: bool = True, signs: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and for each text the place of its first word.

    ``offsets`` bound the texts in ``data``. The second array has one entry
    more than there are texts. With ``signs``, runs of ASCII signs are words of
    their own; else they belong to the word that they touch.
    """
    data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    kind = CLASSES[data] if signs else (CLASSES[data] > 0).view(np.uint8)
    cut = np.ones(len(data) + 1, bool)
    np.not_equal(kind[1:], kind[:-1], out=cut[1:-1])
    cut[offsets] = True
    starts = np.flatnonzero(cut[:-1] & (kind > 0))
    ends = np.flatnonzero(cut[1:] & (kind > 0)) + 1
    hashes = hashed_spans(LOWER[data] if lower else data, starts, ends)
    return hashes, np.searchsorted(starts, offsets)


def hashed_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` consecutive word hashes."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total = total * np.uint64(BASE) + hashes[k : k + count]
    return mixed(total)
