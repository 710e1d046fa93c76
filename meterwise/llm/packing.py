"""Pack tokenized documents into fixed-length training sequences.

Bounded-space online packing: each partition keeps a fixed number of open
windows.  A document's full windows go out at once; its rest goes where it fits
best.  If it fits nowhere, it is cut so that the fullest window becomes full and
leaves.  The windows still open at the end are merged, and the last incomplete
one is cut into lengths that are powers of two.  So no sequence needs padding,
nothing is shuffled, and memory does not depend on the data.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Ids in a full sequence.
WINDOW = 1024
#: Windows that a partition keeps open.
OPEN_WINDOWS = 64
#: Closes every document.
END_ID = 0

#: How byte-level BPE vocabularies of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = ("start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, sequence_length long")


def read_vocabulary(tokenizer: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """The tokens of a byte-level BPE tokenizer file (JSON) with their ids, which
    are also the order of the merges, and the special tokens, which are never split.

    Such files write each byte as a visible character: itself if it is visible
    in Latin-1, else the next one from U+0100 on.
    """
    with open(tokenizer, encoding="utf-8") as f:
        described = json.load(f)
    special = {t["content"]: t["id"] for t in described.get("added_tokens", []) if t.get("special")}
    visible = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
    hidden = [b for b in range(256) if b not in visible]
    byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    ranks = {bytes(byte[c] for c in token): i for token, i in described["model"]["vocab"].items() if i not in special.values()}
    return ranks, special


@lru_cache(maxsize=2)
def _encoding(ranks: tuple[tuple[bytes, int], ...], special: tuple[tuple[str, int], ...]):
    import tiktoken  # only packing needs it

    return tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=dict(ranks), special_tokens=dict(special))


class Packer:
    """Places ids into windows; ``done`` collects the pieces of closed sequences.

    A piece is (document, start, ids, document length); sequences are numbered
    from ``first_sequence``.
    """

    def __init__(self, first_sequence: int = 0, window: int = WINDOW, open_windows: int = OPEN_WINDOWS):
        self.window = window
        self.sequence = first_sequence
        self.done: list[tuple] = []
        self.windows: dict[int, list[tuple]] = {i: [] for i in range(open_windows)}
        self.free = [(window, i) for i in range(open_windows)]  # room and window, least room first

    def add(self, document: object, ids: np.ndarray) -> None:
        """Place all ids of a document."""
        start, n = 0, len(ids)
        while n - start >= self.window:
            self._close([(document, start, ids[start: start + self.window], n)])
            start += self.window
        while start < n:
            best = bisect_left(self.free, (n - start, -1))
            room, i = self.free.pop(best if best < len(self.free) else 0)
            piece = ids[start: start + room].copy()  # not a view that keeps the whole document
            self.windows[i].append((document, start, piece, n))
            start += len(piece)
            if len(piece) == room:
                self._close(self.windows[i])
                self.windows[i], room = [], self.window
            else:
                room -= len(piece)
            insort(self.free, (room, i))

    def finish(self) -> None:
        """Merge what the open windows hold into full sequences and powers of two."""
        left = sum(self.window - room for room, _ in self.free)
        pieces = [p for _, i in self.free for p in self.windows[i]]
        self.windows, self.free = {}, []
        while left:
            length = self.window if left >= self.window else 1 << (left.bit_length() - 1)
            left -= length
            taken = []
            while length:
                document, start, ids, n = pieces.pop(0)
                taken.append((document, start, ids[:length], n))
                if len(ids) > length:
                    pieces.insert(0, (document, start + length, ids[length:], n))
                length -= len(taken[-1][2])
            self._close(taken)

    def _close(self, pieces: list[tuple]) -> None:
        total, offset = sum(len(p[2]) for p in pieces), 0
        for document, start, ids, n in pieces:
            self.done.append((document, start, len(ids), zlib.crc32(ids), n, self.sequence, offset, total))
            offset += len(ids)
        self.sequence += 1


def pack(documents: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
         window: int = WINDOW, open_windows: int = OPEN_WINDOWS) -> DataFrame:
    """Tokenize every document and pack it; a row for each piece of a document.

    ``start``, ``length`` and ``doc_tokens`` place the piece in its document,
    ``sequence_id`` and ``offset`` in a sequence of ``sequence_length`` ids;
    ``ids_crc32`` is the checksum of its ids as little-endian 32-bit numbers.
    Each document ends with ``END_ID``; a null text is empty and has only that.
    A special token's text becomes that token.  Repeated rows are
    packed as often as they occur.  The tokenizer file is read by the caller's
    process only.
    """
    vocabulary = documents.sparkSession.sparkContext.broadcast(tuple(tuple(x.items()) for x in read_vocabulary(tokenizer)))
    rows = documents.select(F.col(f"`{key}`").alias(key), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("whole text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(*vocabulary.value)
        packer = Packer(TaskContext.get().partitionId() << 33, window, open_windows)
        end = np.array([END_ID], np.uint32)
        kind = pa.null()
        for batch in batches:
            kind = batch.schema.field(0).type
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                for document, whole in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    packer.add(document, np.concatenate([encoding.encode_to_numpy(whole, allowed_special="all"), end]))
            yield _pieces(packer, kind)
        packer.finish()
        yield _pieces(packer, kind)

    def _pieces(packer: Packer, kind: pa.DataType) -> pa.RecordBatch:
        columns = list(zip(*packer.done)) or [()] * 8
        packer.done = []
        names = [key, *(x.split()[0] for x in PIECES.split(", "))]
        return pa.RecordBatch.from_arrays([pa.array(c, kind if i == 0 else pa.int64()) for i, c in enumerate(columns)], names=names)

    key_type = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(run, f"`{key}` {key_type}, {PIECES}")
