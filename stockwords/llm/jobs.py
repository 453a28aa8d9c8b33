"""The operators applied to whole tables of a folder.

Each job takes ``(spark, folder)`` and reads ``<folder>/<table>.parquet``.
Vocabulary files are looked up in the folder named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwords.llm import (
    conversation_trie,
    exact_dedup,
    language_id,
    licences,
    line_dedup,
    packing,
    sentencepiece_codec,
    simhash,
    sketches,
    token_shards,
    vector_search,
    warc,
    whitening,
)
from stockwords.llm.tokens import token_bytes, token_count
from stockwords.sources.storage import scratch_path
from stockwords.sources.tables import read_table


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sentencepiece_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document: doc_id, n_tokens, and digests of ids and decoded text."""
    model = vocabulary("piece_bpe_32k.model")
    ids = (read_table(spark, folder, "documents")
           .select("doc_id", sentencepiece_codec.encode("text", model).alias("ids")))
    return ids.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(sentencepiece_codec.decode("ids", model), 256).alias("decoded_sha256"))


def packed(docs: DataFrame, capacity: int = 2048) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into token sequences: one row per piece with its place."""
    tokens = docs.select("doc_id", token_bytes("text", vocabulary("byte_bpe_50k.tiktoken")).alias("tokens"))
    pieces = packing.cut_pieces(tokens, capacity=capacity)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32")),
                        capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in as few 2048-token sequences as found."""
    return packed(read_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint (hexadecimal) and near-duplicate component."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", simhash.as_hex("fingerprint"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept for testing classifiers and never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from the two thirds not held out."""
    docs = read_table(spark, folder, "documents")
    filters = language_id.fit(docs.where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), filters.predict("text").alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without runs of lines that repeat earlier ones: doc_id, text, removed_lines."""
    return line_dedup.remove_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))


def archived_pages(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write all pages as WARC archives to ``output`` and list the records read back.

    Without ``output`` the archives go to a new folder in the shared folder.
    """
    output = output or scratch_path(spark, "warc")
    spark.dataSource.register(warc.WarcSource)
    warc.records(read_table(spark, folder, "pages")).write.format("warc").mode("append").save(output)
    page = lambda urn: F.regexp_extract(urn, r"(-?\d+)$", 1).try_cast("long")
    return spark.read.format("warc").load(output).select(
        page(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page(F.col("refers_to")).alias("refers_to"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth one: query_id, rank, vec_id, score."""
    return vector_search.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and an edited form of it, and compare them with each other and the next."""
    return sketches.compare_with_next(read_table(spark, folder, "documents"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names: doc_id, licences, sentences, unmatched."""
    return licences.scan(read_table(spark, folder, "documents"))


def training_rows(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write all documents as token shards in training order and list the rows read back.

    Without ``output`` the shards go to a new folder in the shared folder.
    """
    output = output or scratch_path(spark, "token-shards")
    token_shards.write_shards(read_table(spark, folder, "documents"), output, vocabulary("byte_bpe_50k.tiktoken"))
    return spark.read.format("token_shards").load(output).select(
        "row", "shard", token_count("tokens").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))


def distinct_documents(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Which of equal documents stays: doc_id, keep_id, group_size, kept, text_sha256.

    The classes and the stream's progress are kept in ``output``; a later call with the
    same folder goes on from there.
    """
    source, output = f"{folder.rstrip('/')}/documents.parquet", output or scratch_path(spark, "distinct")
    exact_dedup.register_arrivals(spark, source, f"{output}/classes", f"{output}/progress")
    return exact_dedup.decisions(spark, source, f"{output}/classes").withColumnRenamed("digest", "text_sha256")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened embeddings in units of 1/64: one row per vector and component."""
    vectors = read_table(spark, folder, "embeddings")
    model = whitening.fit(vectors, components=32, scale=64, offset=1_000_000)
    shares = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return (model.apply(vectors, "vec_id", "embedding").select("vec_id", "deviation", F.posexplode("whitened").alias("_place", "whitened"))
            .select("vec_id", (F.col("_place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(shares, F.col("_place")).alias("explained"), F.lit(model.identity_error).alias("identity_error")))


def rebuilt_conversations(conversations: DataFrame) -> DataFrame:
    """Paths in which every five conversations share up to eight first turns, as edited or continued chats do.

    Conversation c begins with the first h turns of c - c % 5, where h is a hash of c
    from 0 to 8, and goes on with its own turns behind its first h.
    """
    paths = conversation_trie.turn_paths(conversations)
    heads = paths.select(F.col("conv_id").alias("_base"), conversation_trie.first_turns("path", 8).alias("_head"))
    h = (F.crc32(F.col("conv_id").cast("string")) % 9).cast("int")
    return paths.join(heads, F.col("conv_id") - F.col("conv_id") % 5 == F.col("_base"), "left").select("conv_id", F.concat(
        F.coalesce(conversation_trie.first_turns("_head", h), F.unhex(F.lit(""))), conversation_trie.later_turns("path", h)).alias("path"))


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """The trie of rebuilt conversations: one row per distinct beginning."""
    return conversation_trie.prefix_trie(rebuilt_conversations(read_table(spark, folder, "conversations")))
