"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame.  ``run``
writes every stage's result as Parquet in the cluster's shared folder and reads
it back as the next stage's documents, so a lost executor repeats little work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwords.llm import jobs, language_id, line_dedup, simhash
from stockwords.sources.storage import hadoop_fs, scratch_path
from stockwords.sources.tables import read_table


LEAST_LANGUAGE_SHARE = 0.05  # of a text's n-grams; random letters reach 0.03, real texts with much junk 0.4


def drop_without_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents in which a language is recognised; null or letterless texts go.

    Texts with fewer letters than an n-gram are too short to judge and stay.  If
    no document has a language label, all texts with letters stay.
    """
    filters = language_id.fit(docs)
    letters = F.regexp_count("text", F.lit(r"\p{L}"))
    if not filters.languages:
        return docs.where(letters > 0)
    return docs.withColumn("_found", filters.predict("text")).where(
        (F.col("_found.lang") != language_id.UNKNOWN)
        & ((F.col("_found.score") >= LEAST_LANGUAGE_SHARE) | (letters < language_id.N))).drop("_found")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut runs of lines that repeat earlier text; documents of which nothing stays go."""
    kept = line_dedup.remove_repeated_lines(docs).drop("removed_lines").where(F.trim("text") != "")
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document of smallest id in each group of near-duplicates.

    Ids tell documents apart: rows that repeat the kept id all stay, and so do
    rows without an id that resemble no document with one.
    """
    found = simhash.near_duplicates(docs)
    first = found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_first"))
    return docs.join(first, docs["doc_id"].eqNullSafe(first["_first"]), "left_semi")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document in a training sequence: one row per piece."""
    return jobs.packed(docs)


STAGES = [
    ("language ID", drop_without_language),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; only the last result stays on disk."""
    docs, written = read_table(spark, folder, "documents"), None
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        if written:
            fs, done = hadoop_fs(spark, written)
            fs.delete(done, True)
        written = path
    return docs
