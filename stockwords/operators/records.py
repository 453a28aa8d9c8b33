"""Raw news lines to typed headline records.

A usual line is ``stock  date  time  title  url`` with fields separated by two
spaces or a tab; the other layout adds a short company name after the stock
(6 fields).  Lines of any other shape give no record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwords.functions.text import (
    drop_trailing_separators,
    normalize_delimiters,
    split_fields,
    split_trimmed,
    strip_noise,
)


def news_fields(value: Column | str = "value") -> Column:
    """Field list of a raw line after tab normalization and noise stripping."""
    return split_fields(strip_noise(normalize_delimiters(value)))


def cleaned_line(value: Column | str = "value") -> Column:
    """Normalized, noise-stripped line without trailing separators."""
    return drop_trailing_separators(strip_noise(normalize_delimiters(value)))


def parse_news(lines: DataFrame, value: str = "value", with_date: bool = False) -> DataFrame:
    """Keep lines of 5 or 6 fields as (stock, title, url) records.

    In both layouts the stock is the first field, the title the second to
    last and the URL the last; nothing is trimmed.  Other columns of ``lines``
    except ``value`` are carried along.  With ``with_date`` the record also
    carries ``n_fields`` and the raw ``date_text`` and ``time_text`` fields (fields 2
    and 3 of a 5-field record, 3 and 4 of a 6-field one).

    The record is produced by a generator over a zero-or-one element array, so
    the cleaning expressions are evaluated once per line rather than copied
    into a pushed-down filter.
    """
    keep = [c for c in lines.columns if c != value]
    f = F.col("_fields")
    n = F.size(f)
    members = [F.get(f, 0).alias("stock"), F.element_at(f, -2).alias("title"),
               F.element_at(f, -1).alias("url")]
    if with_date:
        members += [n.alias("n_fields"),
                    F.when(n == 5, F.get(f, 1)).otherwise(F.get(f, 2)).alias("date_text"),
                    F.when(n == 5, F.get(f, 2)).otherwise(F.get(f, 3)).alias("time_text")]
    record = F.when(n.isin(5, 6), F.array(F.struct(*members)))
    # Separate projections keep the cleaning regexes evaluated once per line:
    # the optimizer does not merge a projection whose expensive output is
    # referenced more than once by the next one.
    return (lines.select(*keep, cleaned_line(value).alias("_line"))
            .select(*keep, split_trimmed("_line").alias("_fields"))
            .select(*keep, F.explode(record).alias("_r"))
            .select(*keep, "_r.*"))


def valid_stock(stock: Column | str = "stock") -> Column:
    """True for a stock that can key the index: non-empty and without a comma."""
    s = F.col(stock) if isinstance(stock, str) else stock
    return (s != "") & ~s.contains(",")


def drop_invalid_keys(postings: DataFrame, word: str = "word", stock: str = "stock") -> DataFrame:
    """Drop postings whose word-stock key could not be read back.

    A key is unusable when the stock is empty or either value holds a comma;
    a trailing-comma stock such as 'sh600001,' is dropped too.  Stocks of
    spaces, upper-case codes and codes with a trailing space are kept as is.
    """
    return postings.where(valid_stock(stock) & ~F.col(word).contains(","))


def dedup_news_lines(news: DataFrame) -> DataFrame:
    """One row per (file, offset): re-delivered copies of a line are taken once.

    Rows sharing file and offset are copies, equal in every column, so a
    distinct over all columns keeps exactly one row per (file, offset).  It
    is a hash aggregation without aggregate functions: map-side partial
    aggregation drops copies before the shuffle even when one line is copied
    very many times, and no sort is needed.
    """
    return news.distinct()
