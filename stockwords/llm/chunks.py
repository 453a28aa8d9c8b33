"""Token ids of texts through a table of distinct chunks.

Natural text repeats its words, so a tokenizer that never merges across the
start of a word need see each distinct word only once.  A Python worker keeps
a table from chunk to ids, segments a chunk when it first meets it, and joins
the ids of a text's chunks back in their order.  The table stops growing at a
fixed size, by which time it holds the frequent chunks; rarer ones are then
segmented on each sight, as are very long ones, such as a text without spaces.
Memory is bounded whatever the corpus' vocabulary.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable


LONGEST = 64  # characters of a chunk that is kept


class ChunkIds(dict):
    """Packed 32-bit ids by chunk, filled on first use up to ``limit`` entries."""

    def __init__(self, encode: Callable[[str], Iterable[int]], limit: int = 500_000):
        super().__init__()
        self.encode, self.limit = encode, limit

    def __missing__(self, chunk: str) -> bytes:
        ids = array("i", self.encode(chunk)).tobytes()
        if len(self) < self.limit and len(chunk) <= LONGEST:
            self[chunk] = ids
        return ids

    def join(self, chunks: Iterable[str]) -> bytes:
        """Ids of consecutive chunks, in order."""
        return b"".join(map(self.__getitem__, chunks))
