"""Forward longest-match segmentation of unspaced Chinese text.

Rules, scanning left to right:

1. if dictionary words start here, take the longest one;
2. else, at an ASCII letter or digit, take the maximal run of ASCII letters
   and digits, case kept;
3. else, at a U+4E00..U+9FA5 character, take it alone;
4. else skip one character.

The dictionary is shipped once to the Python workers inside an Arrow-batched
pandas UDF that walks each text with an index of the words' first two characters,
which costs time linear in the text length whatever the dictionary size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

def forward_longest_match(words: Iterable[str], stop_words: Iterable[str] = ()) -> Callable[[str | None], list[str]]:
    """Return a function that tokenizes one text by the four rules above.

    Tokens equal to a stop word are left out.

    The returned function holds its own index and references no module
    globals, so it pickles by value and needs nothing but Python on workers.
    """
    word_set = frozenset(w for w in words if w)
    by_start: dict[str, set[int]] = {}  # lengths of the longer words by their first two characters, which few places share
    for w in word_set:
        if len(w) > 1:
            by_start.setdefault(w[:2], set()).add(len(w))
    lengths = {start: sorted(ls, reverse=True) for start, ls in by_start.items()}
    stops = frozenset(stop_words)
    alnum = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789")

    def tokenize(text: str | None) -> list[str]:
        if not text:
            return []
        out: list[str] = []
        i, n = 0, len(text)
        while i < n:
            for ln in lengths.get(text[i:i + 2], ()):
                token = text[i:i + ln]  # shorter at the end of the text, where it is the longest candidate too
                if token in word_set:
                    out.append(token)
                    i += len(token)
                    break
            else:
                c = text[i]
                i += 1
                if "一" <= c <= "龥" or c in word_set:
                    out.append(c)
                elif c in alnum:
                    j = i
                    while j < n and text[j] in alnum:
                        j += 1
                    out.append(text[i - 1:j])
                    i = j
        return [token for token in out if token not in stops] if stops else out

    return tokenize


def segment_column(col: Column | str, words: Iterable[str], stop_words: Iterable[str] = ()) -> Column:
    """Tokens of a text column as array<string>, stop words left out; null text gives an empty list."""
    tokenize = forward_longest_match(words, stop_words)

    def _segment(texts: pd.Series) -> pd.Series:
        return pd.Series([tokenize(t) for t in texts], dtype=object)

    # Deterministic, so identical plans share their shuffles.  Token lists are
    # exploded with explode_outer plus a null filter, because the optimizer
    # would push a filter inferred from a plain explode below this call and
    # evaluate it twice.
    return F.pandas_udf(_segment, ArrayType(StringType()))(col)
