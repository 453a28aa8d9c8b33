"""The word-stock inverted index and queries over it.

Input is one posting row per kept token occurrence of a headline title:
(word, stock, url), already filtered by drop_invalid_keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_by_stock(postings: DataFrame) -> DataFrame:
    """Occurrences per (word, stock); partial counts combine map-side, so hot keys stay cheap."""
    return postings.groupBy("word", "stock").agg(F.count("*").alias("freq"))


def collect_urls(postings: DataFrame) -> DataFrame:
    """The URL of every occurrence per (word, stock), repeats kept, sorted by code point."""
    return postings.groupBy("word", "stock").agg(F.sort_array(F.collect_list("url")).alias("urls"))


def build_index(postings: DataFrame) -> DataFrame:
    """(word, freq, stock, urls) in one aggregation, so size(urls) = freq.

    One shuffle on (word, stock).  The URL list of a key is one row by
    definition; for keys too hot for one row use ``postings_long``.
    """
    return (postings.groupBy("word", "stock")
            .agg(F.count("*").alias("freq"), F.sort_array(F.collect_list("url")).alias("urls"))
            .select("word", "freq", "stock", "urls"))


def sort_index(index: DataFrame) -> DataFrame:
    """Index order: word descending, then freq descending, then stock ascending."""
    return index.orderBy(F.desc("word"), F.desc("freq"), F.asc("stock"))


def postings_long(postings: DataFrame) -> DataFrame:
    """Long-form index: occurrences per (word, stock, url); no row grows with a hot key."""
    return postings.groupBy("word", "stock", "url").agg(F.count("*").alias("occurrences"))


def word_stock_spread(postings: DataFrame) -> DataFrame:
    """Per word: number of stocks, total occurrences and distinct URLs."""
    return postings_long(postings).groupBy("word").agg(F.countDistinct("stock").alias("stocks"),
                                                       F.sum("occurrences").alias("freq"),
                                                       F.countDistinct("url").alias("urls"))


def _query_words(words) -> list[str]:
    found = sorted({w for w in words if w is not None})
    if not found:
        raise ValueError("at least one query word is required")
    return found


def index_lookup(index: DataFrame, words) -> DataFrame:
    """Index rows of the query words, ordered by word, then freq descending, then stock."""
    q = _query_words(words)
    return (index.where(F.col("word").isin(q))
            .select("word", "stock", "freq", "urls")
            .orderBy(F.asc("word"), F.desc("freq"), F.asc("stock")))


def index_and_search(postings: DataFrame, words) -> DataFrame:
    """(stock, url) whose URL is listed under every query word for that stock.

    hits = the number of times the URL appears in those lists.  Computed from
    postings filtered to the query words, so only their rows are shuffled.
    """
    q = _query_words(words)
    return (postings.where(F.col("word").isin(q))
            .groupBy("stock", "url")
            .agg(F.countDistinct("word").alias("_words"), F.count("*").alias("hits"))
            .where(F.col("_words") == len(q))
            .select("stock", "url", "hits"))


def merge_entries(entries: DataFrame) -> DataFrame:
    """One entry per (word, stock): freq summed, URL lists concatenated and sorted."""
    return (entries.groupBy("word", "stock")
            .agg(F.sum("freq").cast("bigint").alias("freq"),
                 F.array_sort(F.flatten(F.collect_list("urls"))).alias("urls")))


def remove_postings(index: DataFrame, postings: DataFrame) -> DataFrame:
    """The index without the given (word, stock, url) postings: word, stock, freq, urls.

    Each posting takes one copy of its URL away, if there is one.  Entries without
    any such posting pass as they are; only the others' URL lists are taken apart.
    """
    gone = postings_long(postings)
    keys = gone.select("word", "stock", F.lit(True).alias("_hit")).distinct()
    marked = index.select("word", "stock", "freq", "urls").join(keys, ["word", "stock"], "left")
    listed = marked.where("_hit").select("word", "stock", F.explode("urls").alias("url"), F.lit(1).cast("bigint").alias("n"))
    left = (listed.unionByName(gone.select("word", "stock", "url", (-F.col("occurrences")).alias("n")))
            .groupBy("word", "stock", "url").agg(F.sum("n").cast("int").alias("n")).where(F.col("n") > 0)
            .groupBy("word", "stock").agg(F.sum("n").cast("bigint").alias("freq"),
                                          F.array_sort(F.flatten(F.collect_list(F.array_repeat("url", F.col("n"))))).alias("urls")))
    return marked.where("_hit is null").drop("_hit").unionByName(left)
