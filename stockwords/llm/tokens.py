"""Byte-level BPE token ids of text columns, packed for storage.

A text's ids come as binary: unsigned 32-bit little-endian numbers without
separators, so that slices, lengths and checksums are plain SQL expressions.
"""

from __future__ import annotations

import base64
from array import array
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from stockwords.llm.batches import strings

# The vocabulary's published split pattern.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SPECIAL_TOKENS = {"<|endoftext|>": 50256}  # the vocabulary's added token, which the rank file does not list


@lru_cache(maxsize=4)
def encoding(rank_file: str) -> tiktoken.Encoding:
    """The vocabulary of a file of ``<base64 token> <id>`` lines and its special tokens."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


def token_bytes(text: Column | str, rank_file: str, end_id: int = 0) -> Column:
    """Ids of ``text`` followed by ``end_id``, as packed bytes; null text counts as empty.

    A special token inside a text is its one id.  ``rank_file`` must
    be readable under this path by every Python worker.
    """
    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        encode = encoding(rank_file).encode
        rows = (array("I", [*encode(text or "", allowed_special="all"), end_id]).tobytes() for text in strings(texts))
        return pa.array(rows, pa.binary())

    return ids(text)


def token_count(tokens: Column | str) -> Column:
    """Number of ids in packed bytes."""
    return (F.octet_length(tokens) / 4).cast("long")
