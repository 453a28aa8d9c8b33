"""Hashes of word shingles."""

from __future__ import annotations

from functools import partial

import numpy as np
import xxhash

HASH = partial(xxhash.xxh64_intdigest, seed=42)


def shingle_hashes(text: str | None, words: int) -> np.ndarray:
    """XXH64 (seed 42) of each run of ``words`` words, repeats included; null counts as empty.

    Words are runs of bytes other than ASCII white space, with A-Z in lower
    case.  A text of fewer words is one shingle, one without words has none.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return np.empty(0, np.uint64)
    size = min(words, len(found))
    shingles = map(b" ".join, zip(*(found[i:] for i in range(size))))
    return np.fromiter(map(HASH, shingles), np.uint64, len(found) - size + 1)
