"""Segmentation, stop-word removal and token explosion as DataFrame steps."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwords.functions.segment import segment_column
from stockwords.operators.dictionary import dictionary_words, stop_word_list


def segment(df: DataFrame, text: str, dictionary, out: str = "tokens", stop_words=None,
            han_only: bool = False) -> DataFrame:
    """Add ``out`` = forward longest-match tokens of ``text``, less the stop words if given.

    ``dictionary`` and ``stop_words`` are word lists or DataFrames with a
    ``word`` column, cleaned as lexicon_clean cleans, and go with the tasks.
    ``han_only`` may be set when ``text`` holds only Han characters, to ship
    only the dictionary words that can match such text.
    """
    words = dictionary_words(dictionary, han_only=han_only)
    stops = [] if stop_words is None else stop_word_list(stop_words)
    return df.withColumn(out, segment_column(F.col(text), words, stops))


def spread(df: DataFrame, partitions: int | None, keys: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """``df`` hashed by ``keys`` (default: all columns) into ``partitions``, or as it is without a number.

    Cleaning and segmentation are CPU-bound per line.  An input in one file or
    row group is one task unless it is spread; a large input needs no spreading.
    """
    return df.repartition(partitions, *(list(keys) or df.columns)) if partitions else df


def remove_stop_words(df: DataFrame, stop_words, tokens: str = "tokens", out: str | None = None) -> DataFrame:
    """Drop tokens exactly equal to a stop word, keeping order and repeats of the rest.

    Only whole tokens match: a stop word inside a longer token does not
    remove it.  Unlike ``array_except`` this keeps repeated tokens.
    """
    stops = frozenset(stop_word_list(stop_words))

    def kept(lists: pd.Series) -> pd.Series:
        return pd.Series([None if x is None else [t for t in x if t not in stops] for x in lists], dtype=object)

    return df.withColumn(out or tokens, F.pandas_udf(kept, "array<string>")(tokens))


def explode_tokens(df: DataFrame, tokens: str = "tokens", keep: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """One row per token occurrence: the ``keep`` columns, ``pos`` (0-based) and ``word``.

    explode_outer with a null filter, rather than explode, keeps the optimizer
    from inferring a non-empty filter and pushing it below the segmentation.
    """
    return (df.select(*keep, F.posexplode_outer(tokens).alias("pos", "word"))
            .where(F.col("word").isNotNull()))
