"""Token ids against the tokenizer libraries, packing and shards as round trips."""

import os
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockwords.llm import packing, sentencepiece_codec, token_shards
from stockwords.llm.tokens import token_bytes, token_count

FOLDER = os.environ.get("TOKENIZER_DIR", "")
PIECES, RANKS = f"{FOLDER}/piece_bpe_32k.model", f"{FOLDER}/byte_bpe_50k.tiktoken"
TEXTS = [None, "", " ", "  ", "a ", " a", "a  b", "one\n two \nthree", "\t", "a▁b▁", "▁", "é  　 x", "it's 'tis can't",
         "😀 中文 \x00", "<|endoftext|> <s>", "a <|endoftext|> b", "word " * 3000, "same text", "same text"]


@pytest.fixture
def docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")


def test_sentencepiece_ids_and_decoding_equal_the_library(docs):
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    ids = docs.select("doc_id", sentencepiece_codec.encode("text", PIECES).alias("ids"))
    for row in ids.withColumn("decoded", sentencepiece_codec.decode("ids", PIECES)).collect():
        expected = model.encode(TEXTS[row.doc_id] or "", add_eos=True)
        assert (row.ids, row.decoded) == (expected, model.decode(expected))


def test_byte_level_ids_equal_the_tokenizers_library(docs):
    tokenizer = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    for row in docs.select("doc_id", token_bytes("text", RANKS).alias("ids")).collect():
        expected = tokenizer.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(row.ids, "<u4").tolist() == expected


def test_packed_pieces_fill_sequences_without_gaps_and_restore_documents(docs):
    tokens = docs.select("doc_id", token_bytes("text", RANKS).alias("tokens"), F.lit("x").alias("piece"))
    whole = {r.doc_id: r.tokens for r in tokens.collect()}
    pieces = packing.cut_pieces(tokens, capacity=64)
    packed = packing.pack(pieces, 64).toPandas()
    for _, own in packed.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 64
    for doc, own in packed.sort_values("piece").groupby("doc_id"):
        assert b"".join(map(bytes, own.tokens)) == whole[doc]
        assert (own.length[1:] == 64).all() and own.start.tolist() == [0, *own.length.cumsum()[:-1]]


@pytest.mark.parametrize("counts", [{}, {5: 1}, {64: 7}, {40: 90_000, 24: 90_000}, {33: 1000, 3: 5}, {22: 300, 21: 300, 20: 300}])
def test_plan_places_every_piece_near_the_lower_bound(counts):
    plan = packing.plan(counts, 64)
    assert {n: c for n, c in plan.placed.items() if c} == counts
    least = max(-(-sum(n * c for n, c in counts.items()) // 64), sum(c for n, c in counts.items() if n > 32))
    assert least <= plan.sequences <= 1.02 * least + 1


def test_packing_an_empty_table(docs):
    tokens = docs.where("false").select("doc_id", token_bytes("text", RANKS).alias("tokens"))
    assert packing.pack(packing.cut_pieces(tokens)).count() == 0


def test_permutation_is_a_bijection_and_depends_on_the_key():
    for size in (1, 2, 5, 1000, 4097):
        assert sorted(token_shards.permute(np.arange(size), size, 3)) == list(range(size))
    assert (token_shards.permute(np.arange(1000), 1000, 3) != token_shards.permute(np.arange(1000), 1000, 4)).any()


def test_shards_hold_every_document_once_and_reading_resumes(spark, docs, tmp_path):
    output = str(tmp_path / "shards")
    token_shards.write_shards(docs, output, RANKS, shards=3, row_ids=128)
    read = lambda start: spark.read.format("token_shards").option("rowIds", 128).option("start", start).load(output)
    rows = sorted(read(0).collect())
    expected = Counter(r.ids for r in docs.select(token_bytes("text", RANKS).alias("ids")).collect())
    found = Counter()
    for shard in sorted({r.shard for r in rows}):
        ids = np.frombuffer(b"".join(r.tokens for r in rows if r.shard == shard), "<u4")
        found.update(part.tobytes() for part in np.split(ids, np.flatnonzero(ids == 0) + 1)[:-1])
    # The text holding a NUL has id 188, not 0, for it: every 0 ends a document.
    assert found == expected
    assert sorted(read(7).collect()) == rows[7:]


def test_token_count_and_checksum_are_plain_sql(docs):
    row = docs.where("doc_id = 5").select(token_bytes("text", RANKS).alias("t")).select("t", token_count("t").alias("n"), F.crc32("t").alias("c")).first()
    assert (row.n, row.c) == (len(row.t) // 4, zlib.crc32(row.t))
