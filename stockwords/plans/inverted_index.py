"""The headline index: for each word and stock, its count in that stock's titles and the URLs.

One plan from the news lines to the sorted index: parse records, drop
unusable stocks, segment titles, drop stop words, explode to postings, and
aggregate per (word, stock) into freq and the sorted URL list, then sort by
word descending, freq descending and stock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwords.operators.index import build_index, merge_entries, remove_postings, sort_index
from stockwords.plans.tokens import title_postings
from stockwords.operators.tokens import spread
from stockwords.sources import keyed_tables
from stockwords.sources.increments import put
from stockwords.sources.news_text import read_news_lines
from stockwords.sources.text_formats import write_index

INDEX_SCHEMA = "word string, stock string, freq bigint, urls array<string>"


def index_postings(news: DataFrame, dictionary, stop_words, value: str = "value",
                   keep: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Valid (word, stock, url) postings, one per kept title token."""
    return title_postings(news, dictionary, stop_words, value=value, keep=keep)


def inverted_index(news: DataFrame, dictionary, stop_words, value: str = "value",
                   ordered: bool = True) -> DataFrame:
    """(word, freq, stock, urls), size(urls) = freq, in index order unless ``ordered`` is False."""
    index = build_index(index_postings(news, dictionary, stop_words, value))
    return sort_index(index) if ordered else index


def run_inverted_index(spark: SparkSession, input_path: str, output_path: str,
                       dictionary, stop_words, style: str = "tab", single_file: bool = False,
                       partitions: int | None = None) -> DataFrame:
    """The headline index as a job: read news text, build the index and write its lines."""
    index = inverted_index(spread(read_news_lines(spark, input_path), partitions), dictionary, stop_words)
    write_index(index, output_path, style=style, single_file=single_file)
    return index


def add_to_index(entries: dict[str, DataFrame], table: str) -> DataFrame:
    """Add index entries to the index stored in ``table``, one row per word and stock, and return its rows.

    ``entries`` names each set of entries.  A name that the table has taken in before changes nothing.
    """
    for name, rows in entries.items():
        put(rows.select("word", "stock", "freq", "urls"), f"{table}/incoming", name)
    spark = next(iter(entries.values())).sparkSession
    return keyed_tables.take_in(spark, table, INDEX_SCHEMA, merge_entries, written=entries)


def withdraw_files(news: DataFrame, files: DataFrame, table: str, dictionary, stop_words) -> DataFrame:
    """Take the headlines of withdrawn ``files`` (file) out of the index stored in ``table`` and return its rows.

    ``news`` has the lines of these files, with all copies that the index has counted.
    A file that was withdrawn before changes nothing more.
    """
    spark = news.sparkSession
    named = files.where("file is not null").select("file", F.concat(F.lit("withdrawn "), "file").alias("change")).distinct()
    new = named.join(keyed_tables.changes(spark, table), "change", "left_anti")
    if not new.isEmpty():
        gone = index_postings(news.join(new, "file", "left_semi"), dictionary, stop_words)
        keyed_tables.replace(remove_postings(keyed_tables.current(spark, table, INDEX_SCHEMA), gone), table, new)
    return keyed_tables.current(spark, table, INDEX_SCHEMA)
