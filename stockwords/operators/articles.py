"""Volume and overlap of news: totals at every level, distinct articles from sketches, and what follows what."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwords.functions.text import utc_date

LEVEL_COLUMNS = ["month", "stock", "site"]
SKETCH_SIZE = 14  # logarithm of the hashes that a sketch keeps; estimates are off by under 1% on average


def news_volume_levels(records: DataFrame) -> DataFrame:
    """Records and distinct articles by month, stock and site, and every total over them.

    level names the columns that a row is about, which tells a total from a URL
    without a site.
    """
    site = F.lower(F.regexp_extract("url", "://([^/]*)", 1))
    rows = records.select(F.trunc(utc_date("received_at"), "month").alias("month"), "stock",
                          F.when(F.col("url").contains("://"), site).alias("site"), "url")
    # Repeats of a URL are added up before the levels multiply the rows.  A URL has one site,
    # so distinct URLs are counted per site only and add up to those of all sites.
    names = [F.when(F.grouping(c) == 0, F.lit(c)) for c in ("month", "stock")]
    per_site = (rows.groupBy(*LEVEL_COLUMNS, "url").agg(F.count("*").alias("_n"))
                .groupingSets([["month", "stock", "site"], ["month", "site"], ["stock", "site"], ["site"]], *LEVEL_COLUMNS)
                .agg(F.concat_ws(",", *names).alias("_level"), F.sum("_n").alias("_records"), F.countDistinct("url").alias("_articles")))
    level = F.concat_ws(",", F.when(F.col("_level") != "", F.col("_level")), F.when(F.grouping("site") == 0, "site"))
    keys = ["_level", "month", "stock"]
    return (per_site.groupingSets([[*keys, "site"], keys], *keys, "site")
            .agg(level.alias("level"), F.sum("_records").alias("records"), F.sum("_articles").alias("articles"))
            .select("level", *LEVEL_COLUMNS, "records", "articles"))


def write_article_sketches(records: DataFrame, path: str) -> None:
    """Store one small sketch of the distinct URLs per stock and UTC arrival day, replacing earlier ones."""
    (records.groupBy("stock", utc_date("received_at").alias("day"))
     .agg(F.theta_sketch_agg("url", F.lit(SKETCH_SIZE)).alias("articles")).write.mode("overwrite").parquet(path))


def article_overlap(spark: SparkSession, path: str, selections: dict[str, tuple[date, date, list[str] | None]]) -> DataFrame:
    """Estimated articles that pairs of selections have in each, in both, in either and in the first only.

    A selection is a first and a last day, and stocks or None for all.  Only the
    sketches are read.  Selections are few: they are parameters, not data.
    """
    names = sorted(selections)

    def holds(name: str):
        first, last, stocks = selections[name]
        inside = F.col("day").between(F.lit(first), F.lit(last))
        return F.when(inside if stocks is None else inside & F.col("stock").isin(stocks), F.lit(name))

    chosen = (spark.read.parquet(path).select("articles", F.explode(F.array_compact(F.array(*map(holds, names)).cast("array<string>"))).alias("name"))
              .groupBy("name").agg(F.theta_union_agg("articles", F.lit(SKETCH_SIZE)).alias("articles")))
    pairs = spark.createDataFrame([(a, b) for i, a in enumerate(names) for b in names[i + 1:]], "a string, b string")
    for side in "ab":
        pairs = pairs.join(chosen.select(F.col("name").alias(side), F.col("articles").alias(f"_{side}")), side, "left")
    estimate = lambda sketch: F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint")
    a, b = F.col("_a"), F.col("_b")
    return pairs.select(
        "a", "b", estimate(a).alias("articles_a"), estimate(b).alias("articles_b"), estimate(F.theta_intersection(a, b)).alias("both"),
        estimate(F.coalesce(F.theta_union(a, b, F.lit(SKETCH_SIZE)), a, b)).alias("either"), estimate(F.coalesce(F.theta_difference(a, b), a)).alias("only_a"))


def followups(records: DataFrame, first, minutes: int = 60) -> DataFrame:
    """Records of the same stock published up to ``minutes`` after a record for which ``first`` holds.

    ``records`` has file, offset, stock and published.  Time is cut into stretches of
    ``minutes``; a record can only follow within its own or the next one, so a busy
    stock is spread over its stretches.
    """
    length = 60 * minutes
    rows = records.withColumn("_at", F.unix_timestamp("published"))
    stretch = F.floor(F.col("_at") / length)
    halts = rows.where(first).select("stock", "file", "offset", F.col("_at").alias("_halt"), F.explode(F.array(stretch, stretch + 1)).alias("_stretch"))
    others = rows.select("stock", F.col("file").alias("next_file"), F.col("offset").alias("next_offset"), "_at", stretch.alias("_stretch"))
    seconds = F.col("_at") - F.col("_halt")
    return halts.join(others, ["stock", "_stretch"]).where(seconds.between(1, length)).select(
        "stock", "file", "offset", "next_file", "next_offset", seconds.alias("seconds"))
