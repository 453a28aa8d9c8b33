"""Phrase search over an index of word positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LISTS = 64  # folders of the index; a search opens those of its words only


def list_number(word: str = "word"):
    return F.pmod(F.xxhash64(word), F.lit(LISTS)).cast("int")


def write_phrase_index(titles: DataFrame, path: str) -> None:
    """Store where each word stands, and the headlines themselves, replacing an earlier index.

    ``titles`` has file, offset, stock, title, url and ``tokens``, one row per record.
    """
    places = titles.select("file", "offset", F.posexplode_outer("tokens").alias("pos", "word")).where("word is not null")
    # Two keys spread a frequent word over files; sorting lets a search skip what it doesn't need.
    (places.withColumn("list", list_number()).repartition("list", F.pmod(F.xxhash64("file", "offset"), F.lit(16)))
     .sortWithinPartitions("list", "word").write.mode("overwrite").partitionBy("list").parquet(f"{path}/places"))
    titles.select("file", "offset", "stock", "title", "url").write.mode("overwrite").parquet(f"{path}/headlines")


def search_phrases(spark: SparkSession, path: str, phrases: dict[str, list[str]]) -> DataFrame:
    """Headlines in which the tokens of a phrase directly follow one another: phrase, file, offset, stock, title, url, hits.

    ``phrases`` gives each phrase's tokens.  Each word's places, moved back by the
    word's number in the phrase, are places where the phrase may start; it does
    where all of its words agree.
    """
    wanted = [(phrase, word, i, len(tokens)) for phrase, tokens in phrases.items() for i, word in enumerate(tokens)]
    asked = spark.createDataFrame(wanted, "phrase string, word string, number int, words int")
    lists = [row[0] for row in asked.select(list_number()).distinct().collect()]
    places = spark.read.schema("file string, offset bigint, pos int, word string, list int").parquet(f"{path}/places")
    starts = (places.where(F.col("list").isin(lists) & F.col("word").isin(sorted({word for _, word, *_ in wanted})))
              .join(F.broadcast(asked), "word").groupBy("phrase", "words", "file", "offset", (F.col("pos") - F.col("number")).alias("start"))
              .agg(F.count("*").alias("n")).where("n = words"))
    hits = starts.groupBy("phrase", "file", "offset").agg(F.count("*").alias("hits"))
    return spark.read.parquet(f"{path}/headlines").join(hits, ["file", "offset"]).select("phrase", "file", "offset", "stock", "title", "url", "hits")
