"""The word ranking: non-stop words seen at least k times, most frequent first.

One plan from the news lines to the ranking: reduce each line to Han
characters, segment, drop stop words, count exactly, keep counts of at least
k, and sort by count descending then word.  The count is exact before the
threshold applies, so a word is never lost because its count in one file or
task is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwords.operators.counts import check_k, count_words, min_frequency, rank_by_frequency
from stockwords.plans.tokens import line_words, title_tokens
from stockwords.operators.tokens import spread
from stockwords.sources.news_text import read_news_lines
from stockwords.sources.text_formats import load_counts, save_counts, write_word_counts


def word_counts(news: DataFrame, dictionary, stop_words, scope: str = "line",
                value: str = "value", by: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Exact (``by``..., word, freq) over all lines, without threshold or order.

    ``scope`` 'line' counts the whole line reduced to Han characters;
    'title' counts only the titles of parsed records (rejected lines add
    nothing).
    """
    if scope == "line":
        words = line_words(news, dictionary, stop_words, value=value, keep=by)
    elif scope == "title":
        toks = title_tokens(news, dictionary, stop_words, value=value, keep=by, han_titles=True)
        words = (toks.select(*by, F.explode_outer("tokens").alias("word"))
                 .where(F.col("word").isNotNull()))
    else:
        raise ValueError(f"scope must be 'line' or 'title', got {scope!r}")
    return count_words(words, by=by)


def word_frequency(news: DataFrame, dictionary, stop_words, k: int = 100,
                   scope: str = "line", value: str = "value") -> DataFrame:
    """Ranked (word, freq) rows with freq >= k: freq descending, then word ascending."""
    k = check_k(k)
    return rank_by_frequency(min_frequency(word_counts(news, dictionary, stop_words, scope, value), k))


def run_word_frequency(spark: SparkSession, input_path: str, output_path: str, k: int,
                       dictionary, stop_words, counts_path: str | None = None,
                       scope: str = "line", single_file: bool = False,
                       partitions: int | None = None) -> DataFrame:
    """The word ranking as a job: read news text, rank the words and write ``freq<TAB>word`` lines.

    The unsorted counts are saved at ``counts_path`` (when given) for reuse,
    and the ranking is read from that saved table, so the segmentation runs
    once.  ``partitions``
    spreads a small input over more tasks.  Only ``output_path`` and ``counts_path`` are written; errors raise.
    Returns the ranking as a DataFrame.
    """
    k = check_k(k)
    lines = spread(read_news_lines(spark, input_path), partitions)
    counts = word_counts(lines, dictionary, stop_words, scope)
    if counts_path:
        save_counts(counts, counts_path)
        counts = load_counts(spark, counts_path)
    ranked = rank_by_frequency(min_frequency(counts, k))
    write_word_counts(ranked, output_path, single_file=single_file)
    return ranked
