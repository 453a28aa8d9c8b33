"""Word counting, thresholding, ordering and ranking."""

from __future__ import annotations

from numbers import Integral

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def check_k(k, name: str = "k") -> int:
    """Validate an integer threshold or cut, rejecting bools, floats and strings."""
    if isinstance(k, bool) or not isinstance(k, Integral):
        raise TypeError(f"{name} must be an integer, got {k!r}")
    return int(k)


def count_words(words: DataFrame, by: tuple[str, ...] | list[str] = (), word: str = "word") -> DataFrame:
    """Exact occurrences per word (and per ``by`` columns) of one-row-per-token input.

    The count is a plain aggregate: partial counts are combined map-side and
    only the exact total is ever compared with a threshold, so no word is
    lost because its count in one task is small, and a hot word costs one
    row per task in the shuffle.
    """
    return words.groupBy(*by, word).agg(F.count("*").alias("freq"))


def min_frequency(counts: DataFrame, k: int = 100) -> DataFrame:
    """Keep words whose exact total reaches ``k`` (inclusive)."""
    k = check_k(k)
    return counts.where(F.col("freq") >= k)


def sort_by_frequency(counts: DataFrame) -> DataFrame:
    """(freq, word) in ranking order: freq descending, then word ascending.

    A global sort: Spark range-partitions by the sort key, so the output
    partitions, and the files written from them in name order, are in
    sequence.
    """
    return counts.select("freq", "word").orderBy(F.desc("freq"), F.asc("word"))


def rank_by_frequency(counts: DataFrame) -> DataFrame:
    """(word, freq) ordered by freq descending then word ascending."""
    return counts.select("word", "freq").orderBy(F.desc("freq"), F.asc("word"))


def top_ranked(df: DataFrame, n: int, value: str = "freq", by: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Rows whose rank within ``by`` groups is at most ``n``, ties at the cut kept.

    rank = 1 + the number of rows of the group with a strictly larger
    ``value``.  Spark drops rows that cannot reach rank n before the shuffle
    (for n up to spark.sql.optimizer.windowGroupLimitThreshold), so a hot group
    sends each task's best rows only.
    """
    n = check_k(n, "n")
    order = Window.partitionBy(*by).orderBy(F.desc(value))
    return df.withColumn("rank", F.rank().over(order)).where(F.col("rank") <= n)


def top_k_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent words with rank, ties at the cut kept, in rank then word order."""
    return (top_ranked(counts, k).select("word", "freq", "rank")
            .orderBy("rank", "word"))


def frequency_of_frequencies(counts: DataFrame) -> DataFrame:
    """How many words occur exactly f times, for each f."""
    return counts.groupBy("freq").agg(F.count("*").alias("words"))


def word_length_profile(counts: DataFrame) -> DataFrame:
    """Words and occurrences per word length in code points."""
    return (counts.groupBy(F.length("word").cast("int").alias("length"))
            .agg(F.count("*").alias("words"), F.sum("freq").cast("bigint").alias("occurrences")))


def merge_counts(counts: DataFrame) -> DataFrame:
    """One row per word: summed freq and the number of rows merged (runs)."""
    return counts.groupBy("word").agg(F.sum("freq").cast("bigint").alias("freq"),
                                      F.count("*").alias("runs"))
