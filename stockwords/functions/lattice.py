"""Most probable segmentation of unspaced Chinese text.

All words that may start at a place form a lattice; dynamic programming from the
end of the text finds the path of largest probability in one pass.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

CLOSE = 1e-9  # logarithms closer than this are equal


def most_probable(words: dict[str, int], counts: dict[str, int], total: int) -> Callable[[str | None], tuple[list[str], float]]:
    """A function that returns the tokens of a text and the logarithm of their probability.

    ``words`` are the dictionary, ``counts`` how often tokens were seen and ``total``
    the sum of all counts.  A token t has the probability (count(t) + 1) / (total +
    dictionary size + 1).  Besides dictionary words, a run of ASCII letters and digits
    from the place on and a single Han character are tokens.  Of equally probable
    splits the one with the longer token at the first difference wins.
    """
    size = math.log(total + len(words) + 1)
    weight = {word: math.log(counts.get(word, 0) + 1) - size for word in words}
    lengths: dict[str, set[int]] = {}
    for word in words:
        lengths.setdefault(word[0], set()).add(len(word))
    by_first = {first: sorted(found, reverse=True) for first, found in lengths.items()}
    ascii_run = re.compile("[A-Za-z0-9]+")

    def tokenize(text: str | None) -> tuple[list[str], float]:
        text = text or ""
        n = len(text)
        best, step = [0.0] * (n + 1), [0] * n
        run_end = [0] * n
        for run in ascii_run.finditer(text):
            for i in range(*run.span()):
                run_end[i] = run.end()
        for i in range(n - 1, -1, -1):
            ends = {i + k for k in by_first.get(text[i], ()) if text[i:i + k] in weight and i + k <= n}
            if run_end[i]:
                ends.add(run_end[i])
            elif "一" <= text[i] <= "龥":
                ends.add(i + 1)
            top = None
            for end in sorted(ends, reverse=True):
                token = text[i:end]
                value = best[end] + (weight[token] if token in weight else math.log(counts.get(token, 0) + 1) - size)
                if top is None or value > top + CLOSE:
                    top, step[i] = value, end
            best[i] = best[i + 1] if top is None else top
        tokens, i = [], 0
        while i < n:
            if step[i]:
                tokens.append(text[i:step[i]])
            i = step[i] or i + 1
        return tokens, best[0]

    return tokenize


def segment_most_probable(text: Column | str, words, counts: dict[str, int], total: int) -> Column:
    """struct<tokens, log_p> of a text column; null text gives no tokens."""
    tokenize = most_probable(dict.fromkeys(words, 0), counts, total)

    def _segment(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([tokenize(t) for t in texts], columns=["tokens", "log_p"])

    return F.pandas_udf(_segment, "tokens array<string>, log_p double")(text)
