"""Find and hash the words of whole Arrow text columns with numpy.

A word is a run of letters, digits and non-ASCII characters, compared in lower
case.  Word hashes come from one running polynomial sum over a text's bytes:
the hash of any byte span is a difference of two sums, so words, word beginnings
and the like cost no loop per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed at a time; keeps the work arrays small.
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_WORD = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])
#: Bytes of words that are whatever stands between ASCII blanks.
NOT_BLANK = np.array([b != 0x20 and not 0x09 <= b <= 0x0D for b in range(256)])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers 0 to ``n`` of the base and of its inverse, at least."""
    if len(_powers[0]) <= n:
        size = 1 << max(16, int(n).bit_length())
        _powers[:] = [np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, x, np.uint64)])) for x in (_BASE, _INVERSE)]
    return _powers


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offset of each text in them; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    return raw[at[0]: at[-1]], at - at[0]


def batches_of_texts(column: pa.Array, block: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Split a text column into row ranges of about ``block`` bytes; a longer
    text is a range of its own."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    first = 0
    while first < len(column):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + block, "right")))
        yield first, last
        first = last


@dataclass
class Words:
    """The words of several texts, in order.

    ``first[i]:first[i + 1]`` are the words of text ``i``; ``start`` and ``end``
    are byte positions in ``data``, where text ``i`` begins at ``offsets[i]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    _sums: np.ndarray

    @property
    def text(self) -> np.ndarray:
        """The index of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its first ``prefix`` bytes."""
        end = self.end if prefix is None else np.minimum(self.end, self.start + prefix)
        _, down = _power_tables(len(self.data))
        return mix((self._sums[end] - self._sums[self.start]) * down[self.start])


def run_hasher(hashes: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes runs of words, given as arrays of their first and
    (exclusive) last positions in ``hashes``."""
    up, down = _power_tables(len(hashes))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up[: len(hashes)])])
    return lambda first, last: mix((sums[last] - sums[first]) * down[first])


def find_words(column: pa.Array, word_bytes: np.ndarray | None = None) -> Words:
    """Locate the words of each text of ``column``; a null text has none.

    With ``word_bytes`` (for each byte, whether it belongs to a word) texts are
    taken as they are, not in lower case.
    """
    data, offsets = utf8(pc.utf8_lower(column) if word_bytes is None else column)
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = (_IS_WORD if word_bytes is None else word_bytes)[data]
    before = np.concatenate([[False], inside[:-1]])
    before[offsets] = False  # a text never continues the word before it
    starts = np.flatnonzero(inside & ~before)
    after = np.concatenate([inside[1:], [False]])
    after[offsets[offsets > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    up, _ = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets), sums)
