"""Token streams shared by the word ranking and the index.

Two scopes exist.  Line scope reduces the whole raw line to Han characters
and segments that (the word ranking).  Title scope parses records first and
segments the cleaned title, where ASCII letter-digit runs are also tokens
(the index).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwords.functions.text import keep_han
from stockwords.operators.records import drop_invalid_keys, parse_news, valid_stock
from stockwords.operators.tokens import segment


def line_tokens(news: DataFrame, dictionary, stop_words=None, value: str = "value",
                keep: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """``keep`` columns and ``tokens``: segmented keep_han text of each line.

    Stop words are removed when a stop list is given.
    """
    cleaned = news.select(*keep, keep_han(value).alias("_han"))
    seg = segment(cleaned, "_han", dictionary, out="tokens", stop_words=stop_words, han_only=True)
    return seg.select(*keep, "tokens")


def title_tokens(news: DataFrame, dictionary, stop_words=None, value: str = "value",
                 keep: tuple[str, ...] | list[str] = (), han_titles: bool = False, valid_only: bool = False) -> DataFrame:
    """Records of ``news`` with ``tokens`` of their titles, plus stock, url and ``keep``.

    ``han_titles`` reduces the title to Han characters before segmenting, the
    reading of the word ranking that counts titles only.  ``valid_only``
    keeps only records whose stock can key the index.
    """
    recs = parse_news(news, value=value).select(*keep, "stock", "title", "url")
    if valid_only:
        recs = recs.where(valid_stock("stock"))
    if han_titles:
        recs = recs.withColumn("title", keep_han("title"))
    seg = segment(recs, "title", dictionary, out="tokens", stop_words=stop_words, han_only=han_titles)
    return seg.select(*keep, "stock", "url", "tokens")


def line_words(news: DataFrame, dictionary, stop_words, value: str = "value",
               keep: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """One row per kept token of every line: ``keep`` columns and ``word``."""
    toks = line_tokens(news, dictionary, stop_words, value, keep)
    return (toks.select(*keep, F.explode_outer("tokens").alias("word"))
            .where(F.col("word").isNotNull()))


def title_postings(news: DataFrame, dictionary, stop_words, value: str = "value",
                   keep: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Index postings: one (``keep``..., pos, word, stock, url) row per kept title token.

    Records with an unusable stock are dropped before segmentation, so no
    work is spent on titles the index cannot key; the word check of
    drop_invalid_keys follows the explode.
    """
    recs = parse_news(news, value=value).where(valid_stock("stock"))
    seg = segment(recs.select(*keep, "stock", "title", "url"), "title", dictionary, stop_words=stop_words)
    posts = (seg.select(*keep, F.posexplode_outer("tokens").alias("pos", "word"), "stock", "url")
             .where(F.col("word").isNotNull()))
    return drop_invalid_keys(posts)
