"""Text formats of the word ranking and the headline index.

Word counts are written as ``freq<TAB>word``; index entries as
``word freq<TAB>stock,url url `` (every URL followed by one space), or in
the bracket layout ``word， freq， stock，[url0, url1]``.  Writers replace
earlier output at the path and touch nothing else; note that Spark's
overwrite clears the path when the write starts, not after it succeeds.
Sorted input is written in order: Spark range-partitions a global sort, so
part files read in name order give the rows in sequence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A count field: one to nineteen ASCII digits (the value must also fit a signed 64-bit integer).
_COUNT = "^[0-9]{1,19}\\z"


def _long_count(text: Column) -> Column:
    return F.when(text.rlike(_COUNT), text.try_cast("bigint"))


def word_count_line(freq: Column | str = "freq", word: Column | str = "word") -> Column:
    """``freq<TAB>word``: the decimal count, one tab, the word."""
    return F.concat(F.col(freq).cast("string") if isinstance(freq, str) else freq.cast("string"),
                    F.lit("\t"), F.col(word) if isinstance(word, str) else word)


def index_line(style: str = "tab") -> Column:
    """One index entry as text; ``style`` is 'tab' (the default layout) or 'bracket'."""
    word, freq, stock, urls = F.col("word"), F.col("freq").cast("string"), F.col("stock"), F.col("urls")
    if style == "tab":
        listed = F.array_join(F.transform(urls, lambda u: F.concat(u, F.lit(" "))), "")
        return F.concat(word, F.lit(" "), freq, F.lit("\t"), stock, F.lit(","), listed)
    if style == "bracket":
        return F.concat(word, F.lit("， "), freq, F.lit("， "), stock, F.lit("，["),
                        F.array_join(urls, ", "), F.lit("]"))
    raise ValueError(f"unknown index style {style!r}")


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a one-column string DataFrame as LF-terminated text, replacing ``path``."""
    lines.write.mode("overwrite").option("lineSep", "\n").text(path)


def _one_file(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` in one partition, in ``order``: one task sorts and writes them all."""
    return rows.coalesce(1).sortWithinPartitions(*order)


def write_word_counts(ranked: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ranked (word, freq) rows as ``freq<TAB>word`` lines in ranking order."""
    rows = _one_file(ranked, F.desc("freq"), F.asc("word")) if single_file else ranked
    write_lines(rows.select(word_count_line().alias("line")), path)


def write_index(index: DataFrame, path: str, style: str = "tab", single_file: bool = False) -> None:
    """Write ordered index rows as text lines in index order."""
    rows = _one_file(index, F.desc("word"), F.desc("freq"), F.asc("stock")) if single_file else index
    write_lines(rows.select(index_line(style).alias("line")), path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text lines of a file or folder written by the writers above, as ``value``."""
    return spark.read.option("lineSep", "\n").text(path)


def parse_word_counts(lines: DataFrame, value: str = "value") -> DataFrame:
    """Parse ``freq<TAB>word`` lines: adds ``word``, ``freq`` and ``reject`` (null if accepted).

    The line splits at its first tab.  No tab, an empty word, or count text
    that is not ASCII digits fitting a signed 64-bit integer rejects it.
    """
    parts = F.split(F.col(value), "\t", 2)
    count_text, word = F.get(parts, 0), F.get(parts, 1)
    freq = F.when(count_text.rlike("^[0-9]+\\z"), count_text.try_cast("bigint"))
    reject = (F.when(F.size(parts) < 2, "no tab")
              .when(word == "", "empty word")
              .when(freq.isNull(), "bad count"))
    return lines.select("*", word.alias("word"), freq.alias("freq"), reject.alias("reject"))


def parse_index_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Parse ``word freq<TAB>stock,url url `` lines into word, freq, stock, urls and ``reject``.

    The line splits at its first tab into key and payload, the key at its
    first space into word and count, the payload at its first comma into
    stock and URL text; URLs are the pieces of the URL text between single
    spaces, empty pieces dropped, in line order.  Nothing is trimmed and freq
    is not checked against the URL count.
    """
    v = F.col(value)
    halves = F.split(v, "\t", 2)
    key, payload = F.get(halves, 0), F.get(halves, 1)
    key_parts = F.split(key, " ", 2)
    word, count_text = F.get(key_parts, 0), F.get(key_parts, 1)
    pay_parts = F.split(payload, ",", 2)
    stock, url_text = F.get(pay_parts, 0), F.get(pay_parts, 1)
    freq = _long_count(count_text)
    urls = F.filter(F.split(url_text, " ", -1), lambda u: u != "")
    reject = (F.when(F.size(halves) < 2, "no tab")
              .when(F.size(key_parts) < 2, "no space in key")
              .when(word == "", "empty word")
              .when(freq.isNull(), "bad count")
              .when(F.size(pay_parts) < 2, "no comma"))
    ok = reject.isNull()
    return lines.select("*",
                        F.when(ok, word).alias("word"), F.when(ok, freq).alias("freq"),
                        F.when(ok, stock).alias("stock"), F.when(ok, urls).alias("urls"),
                        reject.alias("reject"))


def accepted(parsed: DataFrame, columns: list[str]) -> DataFrame:
    return parsed.where(F.col("reject").isNull()).select(*columns)


def quarantined(parsed: DataFrame, value: str = "value") -> DataFrame:
    return parsed.where(F.col("reject").isNotNull()).select(value, F.col("reject").alias("reason"))


def read_index(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Index text at ``path`` as (entries, quarantine of rejected lines with their text)."""
    parsed = parse_index_lines(read_lines(spark, path))
    return accepted(parsed, ["word", "freq", "stock", "urls"]), quarantined(parsed)


def read_word_counts(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Word-count text at ``path`` as (word, freq) rows and a quarantine of rejected lines."""
    parsed = parse_word_counts(read_lines(spark, path))
    return accepted(parsed, ["word", "freq"]), quarantined(parsed)


def save_counts(counts: DataFrame, path: str, format: str = "parquet") -> None:
    """Save a (word, freq) table for reuse by later jobs.

    ``format`` is any DataFrame format ('parquet', 'orc', 'json', ...), which
    replaces an earlier copy at ``path``, or 'sequencefile' for a Hadoop
    SequenceFile of (Text word, IntWritable count), the exchange format of
    MapReduce word counts; that writer refuses an existing path and counts of
    2^31 or more.
    """
    typed = counts.select(F.col("word").cast("string"), F.col("freq").cast("bigint"))
    if format == "sequencefile":
        too_big = F.col("freq") >= 2 ** 31
        checked = typed.select("word", F.when(too_big, F.raise_error(F.lit("count too large for IntWritable")))
                               .otherwise(F.col("freq").cast("int")).alias("freq"))
        checked.rdd.map(lambda r: (r[0], r[1])).saveAsNewAPIHadoopFile(
            path, "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat",
            keyClass="org.apache.hadoop.io.Text", valueClass="org.apache.hadoop.io.IntWritable")
        return
    typed.write.mode("overwrite").format(format).save(path)


def load_counts(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Load a table written by ``save_counts``, or a (Text, IntWritable or LongWritable) SequenceFile."""
    if format == "sequencefile":
        pairs = spark.sparkContext.sequenceFile(path, "org.apache.hadoop.io.Text")
        return spark.createDataFrame(pairs, "word string, freq bigint")
    return spark.read.format(format).load(path).select("word", F.col("freq").cast("bigint"))
