"""Every operator and pipeline stage on odd rows, clashing column names and empty tables."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stockwords.llm import (
    jobs,
    language_id,
    licences,
    line_dedup,
    sentencepiece_codec,
    simhash,
    sketches,
    token_shards,
    vector_search,
    warc,
)

LONG = "one line of more than eight words stands here again\n" * 4000
ROWS = [(1, "a text of some words, long enough to count", "aa"), (1, "a text of some words, long enough to count", "aa"),
        (2, None, None), (3, "", "aa"), (4, LONG, None), (None, "a text without an id", "bb"), (None, None, None), (5, "\n \n", "bb")]
# Names that the operators use themselves.
CLASHING = ["_id", "_text", "fp", "hash", "first", "root", "node", "part", "guest", "slot", "shard", "tokens", "_ids", "piece",
            "start", "length", "_salt", "_number", "_place", "sequence_id", "offset", "removed", "removed_lines", "line", "n",
            "sha1", "bytes", "id", "v", "block", "dim", "is_query", "component_id", "fingerprint", "_found", "_first", "draw"]


def documents(spark, rows):
    return spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, t, lang in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")


def ids(found, column="doc_id"):
    return sorted((r[0] for r in found.select(column).collect()), key=lambda i: (i is not None, i))


@pytest.fixture(scope="module", params=["odd rows", "no rows"])
def docs(spark, request, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    documents(spark, ROWS if request.param == "odd rows" else []).withColumns({c: F.lit("x") for c in CLASHING}).write.parquet(path)
    return spark.read.parquet(path)


def model(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("operator", [
    lambda docs: docs.select("doc_id", sentencepiece_codec.encode("text", model("piece_bpe_32k.model"))),
    licences.scan,
    simhash.near_duplicates,
    sketches.compare_with_next,
    line_dedup.remove_repeated_lines,
    lambda docs: docs.select("doc_id", language_id.fit(docs).predict("text")),
    lambda docs: jobs.packed(docs).where("piece = 0"),
], ids=["sentencepiece", "licences", "simhash", "sketches", "lines", "language", "packing"])
def test_one_row_for_every_document(docs, operator):
    assert ids(operator(docs)) == ids(docs)


def test_shards_hold_all_ids(spark, docs, tmp_path):
    output = str(tmp_path)
    token_shards.write_shards(docs, output, model("byte_bpe_50k.tiktoken"), shards=3)
    written = spark.read.format("token_shards").load(output).agg(F.sum(jobs.token_count("tokens"))).first()[0]
    assert written == docs.agg(F.sum(jobs.token_count(jobs.token_bytes("text", model("byte_bpe_50k.tiktoken"))))).first()[0]


def test_archives_hold_all_pages(spark, docs, tmp_path):
    output = str(tmp_path)
    pages = docs.withColumnsRenamed({"doc_id": "page_id", "text": "html"}).withColumn("url", F.lit(None).cast("string"))
    spark.dataSource.register(warc.WarcSource)
    warc.records(pages).write.format("warc").mode("append").save(output)
    assert spark.read.format("warc").load(output).count() == docs.count()


def test_vectors_with_clashing_columns_and_without_rows(spark, docs):
    vectors = docs.withColumn("vec_id", F.col("doc_id")).withColumn(
        "embedding", F.when(F.col("text") != "", F.array(F.col("doc_id").cast("float"), F.lit(1.0).cast("float"))))
    found = vector_search.nearest(vectors, F.col("vec_id") == 4, k=2).collect()
    assert [(r.rank, r.vec_id) for r in sorted(found, key=lambda r: r.rank)] == ([(1, 5), (2, 1)] if docs.count() else [])


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd rows", "no rows"])
def test_stages_keep_the_columns_of_documents(spark, rows, tmp_path):
    docs = documents(spark, rows)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).dtypes == docs.dtypes, name
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert (corpus_pipeline.run(spark, str(tmp_path)).count() > 0) == bool(rows)


def test_many_licence_notices_in_one_text():
    text = "All rights reserved. Released under the MIT License.\n" * 50_000
    assert licences.match_rules(licences.sentence_ids(text)) == (["All-rights-reserved", "MIT"], [])
    assert licences.match_rules(["mit-grant", "mit-grant", "mit-notice", "mit-notice", "mit-notice"]) == (["MIT"], ["mit-notice"])
