"""SentencePiece encoding and decoding of text columns.

SentencePiece turns spaces into the marker ``▁``.  When no piece of the model
holds a marker behind another character, merges never cross the start of a
marked word: each distinct marked word is segmented once and the ids are joined
back by position (see ``chunks``).  A model that has crossing pieces, or whose
normalizer rewrites white space, is applied to whole texts instead; both give
the ids the library gives for the whole text.

Null text is encoded as the empty text.  Texts of any length are taken whole.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from stockwords.llm.chunks import ChunkIds

MARKER = "▁"
MARKED_WORD = re.compile(f"{MARKER}*[^{MARKER}]+|{MARKER}+")
PROBE = "  two  spaces\tand a tail "


@lru_cache(maxsize=4)
def _processor(model_file: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


def marked_words(text: str) -> list[str]:
    """The words of ``text`` without their first marker, which the library adds itself."""
    words = text.split(" ")
    if all(words) and MARKER not in text:
        return words
    return [word[1:] for word in MARKED_WORD.findall(MARKER + text.replace(" ", MARKER))] if text else []


@lru_cache(maxsize=4)
def text_encoder(model_file: str) -> Callable[[str], bytes]:
    """A function from text to packed 32-bit ids, equal to the library's for the whole text."""
    model = _processor(model_file)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    # The library gives nothing for an empty text, which here stands for a lone marker.
    words = ChunkIds(lambda word: model.encode(word) or [model.piece_to_id(MARKER)])

    def whole(text: str) -> bytes:
        return np.array(model.encode(text), np.int32).tobytes()

    def by_word(text: str) -> bytes:
        return words.join(marked_words(text))

    crossing = any(MARKER in piece.lstrip(MARKER) for piece in pieces)
    return whole if crossing or by_word(PROBE) != whole(PROBE) else by_word


def encode(text: Column | str, model_file: str, end_id: bool = True) -> Column:
    """Ids of ``text`` as array<int>, followed by the model's end id if ``end_id``.

    ``model_file`` must be readable under this path by every Python worker.
    """
    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        ids_of = text_encoder(model_file)
        tail = np.array([_processor(model_file).eos_id()] * end_id, np.int32).tobytes()
        rows = [ids_of(text or "") + tail for text in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, rows)], dtype=np.int64) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(rows), np.int32)))

    return ids(text)


def decode(ids: Column | str, model_file: str) -> Column:
    """Text of an array<int> of ids; null gives null.  End ids decode to nothing."""
    @F.arrow_udf("string")
    def text(rows: pa.Array) -> pa.Array:
        model = _processor(model_file)
        texts = (model.decode(row.values.to_numpy().tolist()) if row.is_valid else None for row in rows)
        return pa.array(texts, pa.string())

    return text(ids)
