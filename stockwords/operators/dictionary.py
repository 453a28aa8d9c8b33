"""Dictionary and stop-list preparation.

Both lists are trimmed of white space of every kind and de-duplicated.  They are
reference lists, not data: every executor needs them whole, so they are collected
and shipped with the tasks that segment text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwords.functions.text import trim_white_space

def lexicon_clean(lexicon: DataFrame, word: str = "word", tag: str | None = "tag") -> DataFrame:
    """One row per distinct trimmed dictionary word with its sorted distinct tags.

    Leading and trailing white space is trimmed; entries empty after trimming
    are dropped.  No case, width or Unicode folding is applied, and inner
    characters such as '·' are kept.
    """
    trimmed = lexicon.select(trim_white_space(F.col(word)).alias("word"),
                             (F.col(tag) if tag and tag in lexicon.columns else F.lit(None).cast("string")).alias("tag"))
    return (trimmed.where(F.col("word") != "")
            .groupBy("word")
            .agg(F.array_sort(F.collect_set("tag")).alias("tags")))


def lexicon_cleaning_report(lexicon: DataFrame, word: str = "word") -> DataFrame:
    """Entries that cleaning dropped or changed: raw, cleaned and what happened.

    action is 'dropped' for an entry empty after trimming, 'trimmed' for one
    whose text changed; 'repeat' marks the extra rows of a word that occurs
    more than once after trimming.
    """
    t = lexicon.select(F.col(word).alias("raw"), trim_white_space(F.col(word)).alias("word"))
    changed = (t.where((F.col("word") == "") | (F.col("word") != F.col("raw")))
               .select("raw", "word",
                       F.when(F.col("word") == "", "dropped").otherwise("trimmed").alias("action"),
                       F.lit(1).cast("bigint").alias("rows")))
    repeats = (t.where(F.col("word") != "").groupBy("word").agg(F.count("*").alias("n"))
               .where(F.col("n") > 1)
               .select(F.lit(None).cast("string").alias("raw"), "word", F.lit("repeat").alias("action"),
                       (F.col("n") - 1).alias("rows")))
    return changed.unionByName(repeats)


def clean_stop_words(stop_words: DataFrame, word: str = "word") -> DataFrame:
    """Distinct trimmed stop words, blank entries dropped."""
    return (stop_words.select(trim_white_space(F.col(word)).alias("word"))
            .where(F.col("word") != "").distinct())


def _clean_list(words) -> list[str]:
    return sorted({w.strip() for w in words if w is not None and w.strip()})


def dictionary_words(dictionary, han_only: bool = False) -> list[str]:
    """Clean dictionary as a sorted list.

    ``dictionary`` is a list of words or a DataFrame with a ``word`` column.
    ``han_only`` keeps only words made of U+4E00..U+9FA5 characters, the only
    ones that can match text already reduced to Han characters.
    """
    if isinstance(dictionary, DataFrame):
        df = lexicon_clean(dictionary, tag=None).select("word")
        if han_only:
            df = df.where(F.col("word").rlike("^[\\u4e00-\\u9fa5]+$"))
        return sorted(row["word"] for row in df.collect())
    words = _clean_list(dictionary)
    if han_only:
        words = [w for w in words if all("一" <= ch <= "龥" for ch in w)]
    return words


def stop_word_list(stop_words) -> list[str]:
    """Clean stop list as a sorted list."""
    if isinstance(stop_words, DataFrame):
        return sorted(row["word"] for row in clean_stop_words(stop_words).collect())
    return _clean_list(stop_words)


def single_char_words(dictionary) -> list[str]:
    """Dictionary words of one Han character (at most 20,902, the size of the block)."""
    if isinstance(dictionary, DataFrame):
        df = (lexicon_clean(dictionary, tag=None).select("word")
              .where(F.col("word").rlike("^[\\u4e00-\\u9fa5]$")))
        return sorted(r[0] for r in df.collect())
    return [w for w in _clean_list(dictionary) if len(w) == 1 and "一" <= w <= "龥"]
