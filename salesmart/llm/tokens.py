"""Words of whole batches of texts as arrays: their places and 64-bit hashes.

Texts come as Arrow arrays and are worked on as one run of UTF-8 bytes, a few
megabytes at a time, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 * 1024 * 1024

_CODES = np.arange(256)
_UPPER = (_CODES >= 65) & (_CODES <= 90)
# A-Z become a-z; every other byte stays.
LOWER = np.where(_UPPER, _CODES + 32, _CODES).astype(np.uint8)
# Anything but an ASCII blank belongs to a word.
NOT_BLANK = ~np.isin(_CODES, [9, 10, 11, 12, 13, 32])
# ASCII letters and digits and all bytes of other characters belong to a word.
ALNUM = ((_CODES >= 48) & (_CODES <= 57)) | _UPPER | ((_CODES >= 97) & (_CODES <= 122)) | (_CODES > 127)

# One random number for each byte at each of 64 places in a word.
_PLACES = 64
_TABLE = np.random.default_rng(20240607).integers(0, 2 ** 64, (_PLACES, 256), np.uint64)[:, LOWER].ravel()


def scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


class Words:
    """Words of consecutive texts.

    ``border[i]`` to ``border[i + 1]`` are the bytes of text i in ``raw``, and
    ``first[i]`` to ``first[i + 1]`` its words; ``start`` and ``stop`` are the places
    of words in ``raw``; ``hash`` ignores the case of A-Z.
    """

    def __init__(self, raw: np.ndarray, borders: np.ndarray, in_word: np.ndarray):
        inside = in_word[raw]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        at_border = borders[:-1][borders[:-1] < len(raw)]
        begins[at_border] = inside[at_border]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:] | begins[1:]
        self.raw = raw
        self.border = borders
        self.start = np.flatnonzero(begins)
        self.stop = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, borders)
        self.hash = self._hashes(inside)

    def _hashes(self, inside: np.ndarray) -> np.ndarray:
        if not len(self.start):
            return np.empty(0, np.uint64)
        sizes = self.stop - self.start
        heads = np.cumsum(sizes) - sizes
        place = np.arange(int(sizes.sum())) - np.repeat(heads, sizes)
        values = _TABLE[(place % _PLACES) * 256 + self.raw[inside]]
        if sizes.max() > _PLACES:
            values *= (2 * (place // _PLACES) + 1).astype(np.uint64)
        return scramble(np.add.reduceat(values, heads) + sizes.astype(np.uint64))

    def __len__(self) -> int:
        return len(self.first) - 1

    def text(self, begin: int, end: int) -> list[bytes]:
        """The words ``begin`` to ``end``, lower-cased."""
        return [LOWER[self.raw[a:b]].tobytes() for a, b in zip(self.start[begin:end], self.stop[begin:end])]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of each run of ``width`` words, and whether it lies within one text."""
        n = max(0, len(self.hash) - width + 1)
        out = np.zeros(n, np.uint64)
        for i in range(width):
            out = out * np.uint64(0x9E3779B97F4A7C15) + self.hash[i:i + n]
        last = np.repeat(self.first[1:], np.diff(self.first))[:n]
        return scramble(out), np.arange(n) + width <= last


def words_of(texts: pa.Array, in_word: np.ndarray) -> Iterator[Words]:
    """The words of ``texts`` (null counts as empty), some megabytes at a time, in order."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    _, places, data = texts.buffers()
    borders = np.frombuffer(places, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    begin = 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(borders, borders[begin] + SLICE_BYTES, "right")) - 1)
        yield Words(raw[borders[begin]:borders[end]], borders[begin:end + 1] - borders[begin], in_word)
        begin = end
