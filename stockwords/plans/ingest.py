"""Landing raw news lines as typed headline records, once each, with a quarantine.

Re-delivered copies (rows equal in file and offset, hence in every column)
are taken once.  A line becomes a record when the parser accepts it and its
stock can key the index; every other line goes to the quarantine with reason
'fields' (the parser rejected it) or 'stock'.  Records plus quarantined lines
equal the distinct lines.  Both tables are rewritten on every run, so a
rerun on the same input replaces rather than appends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwords.functions.text import split_trimmed
from stockwords.operators.records import cleaned_line, dedup_news_lines, valid_stock
from stockwords.operators.tokens import segment
from stockwords.sources.storage import exists

RECORD_COLUMNS = ["file", "offset", "received_at", "stock", "title", "url"]
QUARANTINE_COLUMNS = ["file", "offset", "value", "reason"]


def classify_lines(news: DataFrame) -> DataFrame:
    """Every line with ``kind`` ('record' or 'quarantine') and its record fields or raw text.

    Records carry stock, title and url; quarantined lines carry value and
    reason ('fields' when the parser rejected the line, else 'stock').  The
    classification is produced by a generator, so later filters on ``kind``
    cannot be pushed below it and copy the cleaning expressions.
    """
    f = F.col("_fields")
    parsed = F.size(f).isin(5, 6)
    stock = F.when(parsed, F.get(f, 0))
    is_record = parsed & valid_stock(stock)
    staged = (news.select("file", "offset", "received_at", "value", cleaned_line("value").alias("_line"))
              .select("file", "offset", "received_at", "value", split_trimmed("_line").alias("_fields")))
    out = F.struct(
        F.when(is_record, "record").otherwise("quarantine").alias("kind"),
        F.when(is_record, stock).alias("stock"),
        F.when(is_record, F.element_at(f, -2)).alias("title"),
        F.when(is_record, F.element_at(f, -1)).alias("url"),
        F.when(~is_record, F.col("value")).alias("value"),
        F.when(~parsed, "fields").when(~is_record, "stock").alias("reason"))
    return (staged.select("file", "offset", "received_at", F.inline(F.array(out)))
            .select("kind", "file", "offset", "received_at", "stock", "title", "url", "value", "reason"))


def split_ingest(news: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, quarantine) of the distinct lines of ``news``, not yet written."""
    lines = classify_lines(dedup_news_lines(news))
    records = lines.where(F.col("kind") == "record").select(*RECORD_COLUMNS)
    quarantine = lines.where(F.col("kind") == "quarantine").select(*QUARANTINE_COLUMNS)
    return records, quarantine


def record_titles(news: DataFrame, dictionary, stop_words) -> DataFrame:
    """The records of the distinct lines of ``news`` with the kept ``tokens`` of their titles."""
    return segment(split_ingest(news)[0], "title", dictionary, stop_words=stop_words)


def ingest_news(news: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write records and quarantine in one pass and return both tables read back.

    The lines are read, de-duplicated and parsed once and written as one
    Parquet dataset partitioned by kind: the record table is
    ``<path>/kind=record`` and the quarantine ``<path>/kind=quarantine``.
    The write replaces earlier output at ``path``.
    """
    spark = news.sparkSession
    classify_lines(dedup_news_lines(news)).write.mode("overwrite").partitionBy("kind").parquet(path)
    return (_read_part(spark, f"{path}/kind=record", RECORD_COLUMNS, RECORD_SCHEMA),
            _read_part(spark, f"{path}/kind=quarantine", QUARANTINE_COLUMNS, QUARANTINE_SCHEMA))


RECORD_SCHEMA = ("file string, offset bigint, received_at timestamp, "
                 "stock string, title string, url string")
QUARANTINE_SCHEMA = "file string, offset bigint, value string, reason string"


def _read_part(spark, path: str, columns: list[str], schema: str) -> DataFrame:
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).select(*columns)
