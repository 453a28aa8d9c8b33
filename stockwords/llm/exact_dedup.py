"""Exact deduplication of documents that keep arriving.

A streaming query keeps one state row for each distinct text: its digest, the id of
the document that stays, the place of that document's content (file and row) and
the number of copies.  The state lies on disk in RocksDB and never expires, so a
copy is found however late it comes.  Copies combine before the shuffle, so a text
that a third of all documents share costs one row per task.

A digest alone never drops a document.  ``decisions`` compares the full bytes of
every text whose digest occurs again, and takes texts apart that share only the
digest.

Texts are equal if they are identical after lower-casing A-Z; null counts as empty.
Of equal texts the document with the largest id stays; rows without an id never
name a group unless all of its rows lack one.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwords.sources.increments import contributions, put
from stockwords.sources.storage import hadoop_fs

STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Each partition has a store of its own; reserving space ahead costs every one megabytes.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalized(text: Column | str) -> Column:
    """``text`` with A-Z in lower case and null as empty text."""
    ascii_only = F.octet_length(text) == F.char_length(text)  # then lower(), which is much faster, changes the same letters
    return F.coalesce(F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)), F.lit(""))


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _documents(read, id_col: str, text_col: str, digest: Callable[[Column], Column]) -> DataFrame:
    """``id, place, text, digest`` of the documents of a batch or streaming read."""
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return (read.select(F.col(id_col).alias("id"), place.alias("place"), normalized(text_col).alias("text"))
            .withColumn("digest", digest(F.col("text"))))


def register_arrivals(spark: SparkSession, source: str, table: str, checkpoint: str, id_col: str = "doc_id",
                      text_col: str = "text", digest: Callable[[Column], Column] = sha256, max_files: int | None = None) -> None:
    """Take the Parquet files that arrived under ``source`` into the state and write changed classes to ``table``.

    The query processes what has arrived, in batches of ``max_files``, and stops.
    It goes on from ``checkpoint`` next time; a batch repeated after a stop
    replaces what it wrote before.
    """
    fs, path = hadoop_fs(spark, source)
    # The streaming reader takes folders and patterns; this pattern matches the one file.
    arriving = f"{source[:-1]}[{source[-1]}]" if fs.getFileStatus(path).isFile() else source
    reader = spark.readStream.schema(spark.read.parquet(source).schema).option("maxFileAge", "36500d")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    classes = (_documents(reader.parquet(arriving), id_col, text_col, digest).groupBy("digest")
               .agg(F.max(F.struct("id", "place")).alias("kept"), F.count("*").alias("n")))
    before = {name: spark.conf.get(name, None) for name in STATE}
    for name, value in STATE.items():
        spark.conf.set(name, value)
    try:
        query = (classes.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                 .foreachBatch(lambda changed, batch: put(changed, table, batch)).trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def decisions(spark: SparkSession, source: str, table: str, id_col: str = "doc_id", text_col: str = "text",
              digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per registered document: ``id_col``, keep_id, group_size, kept, digest.

    ``kept`` is true for one row of each group; of rows that share the kept id, too,
    for the one at the retained place.  Runs one job first, which compares the bytes.
    """
    docs = _documents(spark.read.parquet(source), id_col, text_col, digest)
    id_type = docs.schema["id"].dataType.simpleString()
    schema = f"digest string, kept struct<id: {id_type}, place: struct<file: string, row: bigint>>, n bigint"
    # A class's count only grows, so its largest row is its latest.
    classes = (contributions(spark, table, schema).groupBy("digest").agg(F.max(F.struct("n", "kept")).alias("state"))
               .select("digest", "state.*"))
    # Hits are grouped by their bytes: a class is confirmed if one text accounts for all of its rows.
    hits = docs.join(classes.where("n > 1").select("digest"), "digest", "left_semi")
    texts = hits.groupBy("digest", "text").agg(F.max(F.struct("id", "place")).alias("kept"), F.count("*").alias("n"))
    mixed = texts.groupBy("digest").agg(F.count("*").alias("texts")).where("texts > 1").select("digest")
    found = docs.join(classes, "digest")
    if not mixed.isEmpty():
        apart = docs.join(mixed, "digest", "left_semi").join(texts, ["digest", "text"])
        found = found.join(mixed, "digest", "left_anti").unionByName(apart)
    return found.select(F.col("id").alias(id_col), F.col("kept.id").alias("keep_id"), F.col("n").alias("group_size"),
                        F.struct("id", "place").eqNullSafe(F.col("kept")).alias("kept"), "digest")
