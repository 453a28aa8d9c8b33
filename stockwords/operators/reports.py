"""Data-quality reports over raw news lines and their records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwords.functions.text import (
    normalize_delimiters,
    split_fields,
    split_trimmed,
    strip_noise,
    trim_white_space,
    utc_date,
)
from stockwords.operators.records import cleaned_line, dedup_news_lines, news_fields, parse_news, valid_stock


def duplicate_lines_report(news: DataFrame) -> DataFrame:
    """Line texts found on two or more rows: value, rows and distinct files."""
    return (news.groupBy("value")
            .agg(F.count("*").alias("rows"), F.countDistinct("file").alias("files"))
            .where(F.col("rows") >= 2))


def redelivered_files(news: DataFrame) -> DataFrame:
    """Files with an offset on two or more rows: distinct offsets and the most copies of one."""
    per_line = news.groupBy("file", "offset").agg(F.count("*").alias("_copies"))
    return (per_line.groupBy("file")
            .agg(F.count("*").alias("lines"), F.max("_copies").alias("copies"))
            .where(F.col("copies") >= 2))


def rejected_lines_report(news: DataFrame) -> DataFrame:
    """Lines the record parser rejects, by field count: lines and distinct texts."""
    counted = (news.select("value", news_fields("value").alias("_f"))
               .select("value", F.size("_f").cast("int").alias("fields")))
    return (counted.where(~F.col("fields").isin(5, 6))
            .groupBy("fields")
            .agg(F.count("*").alias("lines"), F.countDistinct("value").alias("values")))


def invalid_key_report(records: DataFrame) -> DataFrame:
    """Stocks that make records unusable for the index: empty or holding a comma."""
    bad = records.where(~valid_stock("stock"))
    return (bad.groupBy("stock")
            .agg(F.count("*").alias("records"))
            .select("stock", F.when(F.col("stock") == "", "empty").otherwise("comma").alias("reason"), "records"))


def news_date(text: str = "date_text"):
    """The date a record carries, from YYYY-MM-DD, YYYY/MM/DD or YYYY年M月D日; null otherwise.

    Only real calendar dates parse: 2017-02-30 gives null.
    """
    t = F.col(text)
    form_ok = (t.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$") | t.rlike("^[0-9]{4}/[0-9]{2}/[0-9]{2}$")
               | t.rlike("^[0-9]{4}年[0-9]{1,2}月[0-9]{1,2}日$"))
    ymd = F.regexp_extract_all(t, F.lit("[0-9]+"), 0)
    iso = F.concat_ws("-", F.get(ymd, 0), F.lpad(F.get(ymd, 1), 2, "0"), F.lpad(F.get(ymd, 2), 2, "0"))
    return F.when(form_ok, F.to_date(F.try_to_timestamp(iso, F.lit("yyyy-MM-dd"))))


def published_time(date_text: str = "date_text", time_text: str = "time_text"):
    """When a record was published, read as UTC; null without a real date and a time of HH:MM or HH:MM:SS."""
    time = F.regexp_extract(F.trim(time_text), "^((?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?)$", 1)
    seconds = F.when(F.char_length(time) == 5, F.concat(time, F.lit(":00"))).otherwise(time)
    return F.try_to_timestamp(F.concat_ws(" ", news_date(date_text).cast("string"), seconds, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ss XXX"))


def published_records(news: DataFrame) -> DataFrame:
    """The usable records of distinct lines with their published time: file, offset, received_at, stock, title, url, published."""
    records = parse_news(dedup_news_lines(news).select("file", "offset", "received_at", "value"), with_date=True).where(valid_stock("stock"))
    # A generator keeps the filter from being pushed below the parsing of the time, which it would repeat.
    published = F.inline(F.array(F.struct(published_time().alias("published"))))
    return (records.withColumn("date_text", F.trim("date_text"))
            .select("file", "offset", "received_at", "stock", "title", "url", published).where("published is not null"))


def late_news_report(records: DataFrame, d: int = 3) -> DataFrame:
    """Records whose arrival day is at least ``d`` days after the date they carry.

    ``records`` must come from parse_news(with_date=True) and carry received_at.
    """
    dated = (records.where(valid_stock("stock"))
             .withColumn("news_date", news_date("date_text"))
             .where(F.col("news_date").isNotNull())
             .withColumn("days_late", F.datediff(utc_date("received_at"), F.col("news_date")).cast("int")))
    return (dated.where(F.col("days_late") >= d)
            .select("file", "offset", "stock", "url", "news_date", "days_late"))


def url_cleaning_report(news: DataFrame) -> DataFrame:
    """Indexed URLs that cleaning altered, with the raw URL: url, raw_url, records.

    The raw URL is the last field of the raw line of which cleaning leaves
    anything, so a trailing star or stray mark is not taken for it.  White
    space around either URL is no difference.
    """
    fields = F.filter(split_fields(normalize_delimiters("value")), lambda f: F.trim(strip_noise(f)) != "")
    recs = parse_news(news.select("value", fields.alias("_raw_fields"))).where(valid_stock("stock"))
    recs = recs.withColumn("raw_url", trim_white_space(F.try_element_at("_raw_fields", F.lit(-1))))
    return (recs.where(F.trim("url") != F.col("raw_url"))
            .groupBy("url", "raw_url").agg(F.count("*").alias("records")))


def stock_code(stock: str):
    """A stock's spelling as a code: without spaces and commas, in lower case."""
    return F.lower(F.regexp_replace(stock, "[ ,]", ""))


def company_name(fields: str):
    """The company name in the fields of a line of the 6-field layout; null if there is none."""
    second = F.when(F.size(fields) == 6, F.trim(F.get(fields, F.lit(1))))
    return F.when(~second.rlike("[0-9]") & (second != ""), second)


def named_lines(news: DataFrame) -> DataFrame:
    """The stock and company name on each line of 5 or 6 fields, as spelled there: spelling, name.

    A generator over zero or one element keeps later filters from being pushed below
    the cleaning of the line, where each would repeat it.
    """
    line = F.struct(F.get("_f", F.lit(0)).alias("spelling"), company_name("_f").alias("name"))
    return (news.select(cleaned_line("value").alias("_line")).select(split_trimmed("_line").alias("_f"))
            .select(F.inline(F.when(F.size("_f").isin(5, 6), F.array(line)))))


def stock_directory(news: DataFrame) -> DataFrame:
    """One row per stock code: stock, company name, spellings in use and number of lines.

    The code is the first field without spaces and commas, in lower case.  The
    name is the most frequent second field of 6-field lines; an empty one or one
    with a digit is no name.  Lines are counted per spelling and name first.
    """
    named = (named_lines(news).groupBy("spelling", "name").agg(F.count("*").alias("n"))
             .groupBy(stock_code("spelling").alias("stock"), "name").agg(F.sum("n").alias("n"), F.collect_set("spelling").alias("spellings")))
    best = F.min(F.when(F.col("name").isNotNull(), F.struct((-F.col("n")).alias("n"), "name")))
    return (named.where("stock <> ''").groupBy("stock")
            .agg(best["name"].alias("name"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("spellings")))).alias("spellings"),
                 F.sum("n").cast("bigint").alias("records")))
