"""Exact streaming dedup, whitening and the conversation trie against plain versions."""

import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockwords.llm import conversation_trie, exact_dedup, jobs, whitening
from tests.conftest import data_dir

RANDOM = random.Random(3)


# Exact dedup ---------------------------------------------------------------------

TEXTS = ["One text", "one TEXT", None, "", "É", "é", "other", "x" * 50_000, "x" * 50_000, "x" * 49_999 + "y", "One text "]


def plain_groups(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[(text or "").encode().lower()].append(i)
    return {i: (max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids}


def decided(found):
    return {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found.collect()}


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: F.substring(text, 1, 1)], ids=["sha256", "clashing digests"])
def test_arrivals_are_grouped_by_all_their_bytes(spark, tmp_path, digest):
    source, table, progress = (str(tmp_path / name) for name in ("source", "table", "progress"))
    rows = [(i, text) for i, text in enumerate(TEXTS * 3)]
    for part in (rows[:20], rows[20:]):  # the second run finds copies of texts from the first
        spark.createDataFrame(part, "doc_id long, text string").withColumn("digest", F.lit(0)).write.mode("append").parquet(source)
        exact_dedup.register_arrivals(spark, source, table, progress, digest=digest, max_files=2)
    exact_dedup.register_arrivals(spark, source, table, progress, digest=digest)
    assert decided(exact_dedup.decisions(spark, source, table, digest=digest)) == plain_groups(rows)


def test_repeated_ids_and_an_empty_folder(spark, tmp_path):
    source, out = str(tmp_path / "documents.parquet"), str(tmp_path / "out")
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (None, "a"), (None, "c")], "doc_id long, text string")
    docs.write.parquet(source)
    found = [(r.doc_id, r.keep_id, r.group_size, r.kept) for r in jobs.distinct_documents(spark, str(tmp_path), out).collect()]
    assert sorted(found, key=str) == sorted([(1, 1, 3, True), (1, 1, 3, False), (None, 1, 3, False), (1, 1, 1, True), (None, None, 1, True)], key=str)
    docs.where("false").write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert jobs.distinct_documents(spark, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_groups_and_digests_of_documents(spark, scale):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir(scale)}/documents.parquet").select("doc_id", "text").collect()}
    found = jobs.distinct_documents(spark, data_dir(scale))
    assert decided(found) == plain_groups(texts.items())
    assert all(r.text_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode().lower()).hexdigest() for r in found.collect())


# Whitening -----------------------------------------------------------------------

@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1], [1, 1, 1, 1, 1], [9, 9, 1, 1, 0], [1e6, 1, 1e-6, 0, 0], [0] * 5, [3], range(1, 60)])
def test_components_are_eigenvectors(values):
    n = len(values)
    basis = np.linalg.qr(np.random.default_rng(1).standard_normal((n, n)))[0]
    matrix = basis * np.array(values, float) @ basis.T
    found, vectors = whitening.principal_components((matrix + matrix.T) / 2)
    positive = sorted((v for v in values if v > 0), reverse=True)
    assert len(found) == len(positive) and np.allclose(found, positive, rtol=1e-9, atol=1e-9 * max(values))
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12 * max(max(values), 1))


def plain_whitening(rows, k=32):
    x = np.floor(64 * rows.astype(float)).astype(np.int64) + 1_000_000
    apart = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(apart.T @ apart / len(x))
    order = np.argsort(-values)[:k]
    return x, apart @ vectors[:, order] / np.sqrt(values[order]), values[order] / values.sum()


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_whitened_embeddings(spark, scale):
    table = spark.read.parquet(f"{data_dir(scale)}/embeddings.parquet").collect()
    usable = [(r.vec_id, r.embedding) for r in table if r.embedding and None not in r.embedding and np.isfinite(r.embedding).all()]
    x, white, explained = plain_whitening(np.array([v for _, v in usable]))
    n, sums = len(x), [int(s) for s in x.sum(axis=0)]
    found = jobs.whitened_vectors(spark, data_dir(scale)).toPandas().sort_values(["component"], kind="stable")
    assert len(found) == n * 32 and found.component.min() == 1 and (found.n == n).all() and found.identity_error.max() < 1e-4
    assert np.allclose(found.groupby("component").explained.first(), explained, rtol=1e-6)
    deviation = {i: sum((n * int(a) - s) ** 2 for a, s in zip(row, sums)) for (i, _), row in zip(usable, x)}
    if len(deviation) == n:  # ids don't repeat
        assert dict(zip(found.vec_id, found.deviation)) == deviation
        table = found.pivot(index="vec_id", columns="component", values="whitened").loc[[i for i, _ in usable]].to_numpy()
        assert np.allclose(table * np.sign((table * white).sum(axis=0)), white, atol=1e-6)


def test_vectors_without_variance_or_rows(spark):
    schema = "vec_id long, embedding array<float>, whitened int"
    same = spark.createDataFrame([(i, [1.0, 2.0], 0) for i in range(5)] + [(7, None, 0), (8, [], 0), (9, [1.0], 0)], schema)
    for vectors, rows in ((same, 5), (same.where("vec_id = 7"), 0), (same.where("false"), 0)):
        model = whitening.fit(vectors)
        assert model.n == rows and [r.whitened for r in model.apply(vectors, "vec_id", "embedding").collect()] == [[]] * rows


# Conversation trie ----------------------------------------------------------------

def plain_trie(rebuilt):
    members = defaultdict(list)
    for conv, turns in rebuilt.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        below = [totals[child] for child in children[node]]
        totals[node] = sum(leaves for leaves, _ in below) or 1, own + sum(saved for _, saved in below)
    ends = {node: ",".join(str(c) for c in sorted(convs) if len(rebuilt[c]) == len(node)) for node, convs in members.items()}
    return sorted((min(convs), len(node), min(members[node[:-1]]) if node else -1, len(convs), len(children[node]), *totals[node],
                   hashlib.sha256(ends[node].encode()).hexdigest()) for node, convs in members.items())


def rows_of(found):
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, *tuple(r)[3:]) for r in found.collect())


@pytest.fixture(params=[1, 7, 40])
def partitions(spark, request):
    before = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", request.param)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before[0])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before[1])


def test_trie_of_chats_with_common_beginnings(spark, partitions, monkeypatch):
    """The chat turns are made up for this test."""
    monkeypatch.setattr(conversation_trie, "CHUNK", 3)
    turns = [("user", "hello"), ("user", "help me"), ("assistant", "yes"), ("", ""), ("user", "é")]
    chats = {i: RANDOM.choices(turns, k=RANDOM.randint(0, 6)) for i in range(250)} | {i: turns[:4] for i in range(250, 400)}
    element = lambda role, text: hashlib.md5(f"{role} {text}".encode()).digest() + len(text.encode()).to_bytes(4, "big")
    paths = [(i, b"".join(element(*turn) for turn in chat)) for i, chat in chats.items()]
    table = spark.createDataFrame(paths, "conv_id long, path binary").repartition(4)
    assert rows_of(conversation_trie.prefix_trie(table)) == plain_trie(chats)
    assert conversation_trie.prefix_trie(table.where("false")).count() == 0


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_trie_of_rebuilt_conversations(spark, scale):
    own = defaultdict(list)
    for r in spark.read.parquet(f"{data_dir(scale)}/conversations.parquet").collect():
        own[r.conv_id].append((r.turn is not None, r.turn or 0, r.role or "", r.text or ""))
    own = {conv: [turn[2:] for turn in sorted(turns)] for conv, turns in own.items()}
    h = {conv: zlib.crc32(str(conv).encode()) % 9 for conv in own}
    rebuilt = {conv: own.get(conv - conv % 5, [])[:h[conv]] + turns[h[conv]:] for conv, turns in own.items()}
    assert rows_of(jobs.conversation_prefixes(spark, data_dir(scale))) == plain_trie(rebuilt)


def test_turns_without_numbers_roles_and_ids(spark):
    rows = [(1, 2, "b", "x"), (1, None, None, None), (1, 2, "a", "y"), (None, 1, "a", "y"), (2, 1, "", ""), (2, 2, "a", "y"), (2, 3, "b", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("path", F.lit(1))
    paths = {r.conv_id: bytes(r.path) for r in conversation_trie.turn_paths(table).collect()}
    assert set(paths) == {1, 2} and paths[1] == paths[2] and len(paths[1]) == 3 * conversation_trie.TURN
