"""Nearest neighbours by inner product over randomly rotated one-bit codes.

Vectors are dealt into blocks.  Within a block each vector, less the block's
mean, is rotated by one random rotation and reduced to the signs of its
components (packed bits) and two correction scalars: its length, and how well
the signs stand for it.  From these an inner product is estimated with a bound
on its error.  For each query the bounds leave the vectors that can be among the
best of the block; only those are scored on the original vectors.

Queries are a stated set and are dealt into blocks too.  Every pair of a query
block and a vector block is one row of work of fixed size, and returns at most k
neighbours per query.  Both kinds of blocks meet in a sort-merge join: copies of
the query blocks for all vector blocks would be far too much to broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwords.sources.storage import ensure_checkpoint_dir

BLOCK_ROWS = 8192
QUERY_ROWS = 1024
QUERY_BLOCKS = 16  # query blocks that meet one copy of a vector block
ERROR_WIDTH = 3.0  # standard deviations of the estimate that the bounds cover
BLOCK = "block int, dim int, ids binary, vectors binary, mean binary, codes binary, lengths binary, agreement binary"
FOUND = "query_id long, vec_id long, score double"


@lru_cache(maxsize=8)
def rotation(dim: int, seed: int = 0) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((dim, dim)))[0]


def encode_block(vectors: np.ndarray) -> dict[str, np.ndarray]:
    """Mean, packed sign bits, lengths and sign agreement of a block's vectors."""
    mean = vectors.mean(axis=0)
    rotated = (vectors - mean) @ rotation(vectors.shape[1])
    lengths = np.linalg.norm(rotated, axis=1)
    agreement = np.abs(rotated).sum(axis=1) / np.sqrt(vectors.shape[1]) / np.where(lengths > 0, lengths, 1)
    return {"mean": mean, "codes": np.packbits(rotated > 0, axis=1), "lengths": lengths,
            "agreement": np.where(lengths > 0, agreement, 1)}


def estimate(queries: np.ndarray, block: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of queries and a block's vectors, and their error bounds."""
    dim = queries.shape[1]
    signs = np.unpackbits(block["codes"], axis=1, count=dim).astype(np.float32) * 2 - 1
    rotated = (queries @ rotation(dim)).astype(np.float32)
    scale = block["lengths"] / block["agreement"]
    middle = rotated @ signs.T * (scale / np.sqrt(dim)) + (queries @ block["mean"])[:, None]
    spread = scale * np.sqrt(np.maximum(1 - block["agreement"] ** 2, 0) / max(dim - 1, 1)) + 1e-6 * (1 + block["lengths"])
    return middle, ERROR_WIDTH * np.linalg.norm(queries, axis=1)[:, None] * spread


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 block: dict[str, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, vector id, score) of each query's best k of a block, its own row left out."""
    middle, error = estimate(queries, block)
    low = middle - error
    low[query_ids[:, None] == ids] = -np.inf
    least = np.partition(low, -k, axis=1)[:, -k] if k < len(ids) else np.full(len(queries), -np.inf)
    hopeful = (middle + error >= least[:, None]) & (query_ids[:, None] != ids)
    if k < len(ids):
        # One matrix product, right up to its rounding, tells which of them can be among the best.
        product = np.where(hopeful, queries @ vectors.T, -np.inf)
        rounding = 4 * vectors.shape[1] * np.finfo(float).eps * np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max()
        hopeful &= ~(product < (np.partition(product, -k, axis=1)[:, -k] - rounding)[:, None])
    result = []
    for query_id, query, rows in zip(query_ids, queries, hopeful):
        rows = np.flatnonzero(rows)
        scores = (vectors[rows] * query).sum(axis=1)  # row by row, so equal vectors score the same
        best = np.lexsort((ids[rows], -scores))[:k]
        result.append((np.full(len(best), query_id), ids[rows[best]], scores[best]))
    return tuple(np.concatenate(column) for column in zip(*result))


def nearest(table: DataFrame, queries: Column, k: int = 20, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """Each query's ``k`` nearest other rows: query_id, rank (from 1), vec_id, score.

    ``queries`` selects the query rows of ``table``.  Nearness is the inner
    product in double precision, ties go to the smaller id.  Vectors that are
    null, zero, hold null or non-finite components, or are not of the table's
    most frequent dimension take no part; neither do rows without an id.
    """
    ensure_checkpoint_dir(table.sparkSession)
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"),
                        queries.alias("is_query")).where(
        "id is not null and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(v, x -> x != 0)")
    sizes = rows.groupBy(F.size("v").alias("dim")).agg(F.count("*").alias("n"), F.count_if("is_query").alias("q"))
    common = sizes.orderBy(F.desc("n"), "dim").first()
    if not common:
        return table.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("v") == common["dim"])
    n_blocks, n_queries = -(-common["n"] // BLOCK_ROWS), -(-common["q"] // QUERY_ROWS)
    blocks = _blocks(rows, n_blocks, True).checkpoint()
    asked = _blocks(rows.where("is_query"), n_queries, False).select(
        F.col("block").alias("q_block"), F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"))
    n_groups = max(1, -(-n_queries // QUERY_BLOCKS))
    pairs = (asked.withColumn("group", F.col("q_block") % n_groups).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
             .join(blocks.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1)))).hint("merge"), ["block", "group"]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                numbers = lambda name, kind=np.float64: np.frombuffer(row[name], kind)
                ids = numbers("ids", np.int64)
                block = {name: numbers(name) for name in ("mean", "lengths", "agreement")}
                block["codes"] = numbers("codes", np.uint8).reshape(len(ids), -1)
                found = search_block(numbers("q_ids", np.int64), numbers("q_vectors").reshape(-1, row["dim"]),
                                     ids, numbers("vectors").reshape(-1, row["dim"]), block, k)
                yield pa.RecordBatch.from_arrays(list(map(pa.array, found)), ["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.mapInArrow(search, FOUND).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _blocks(rows: DataFrame, n: int, coded: bool) -> DataFrame:
    """One row per block of about equally many vectors, with their codes if ``coded``."""
    def gather(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        order = np.argsort(ids, kind="stable")
        vectors = np.stack(table.column("v").to_numpy())[order]
        block = {"block": table.column("block")[0].as_py(), "dim": vectors.shape[1], "ids": ids[order], "vectors": vectors}
        block |= encode_block(vectors) if coded else dict.fromkeys(("mean", "codes", "lengths", "agreement"))
        packed = {name: [value.tobytes() if isinstance(value, np.ndarray) else value] for name, value in block.items()}
        types = [pa.int32(), pa.int32(), *[pa.binary()] * 6]
        return pa.table([pa.array(packed[part.split(" ")[0]], t) for part, t in zip(BLOCK.split(", "), types)],
                        [part.split(" ")[0] for part in BLOCK.split(", ")])

    dealt = rows.select("id", "v", F.pmod(F.xxhash64("id"), F.lit(max(n, 1))).cast("int").alias("block"))
    return dealt.groupBy("block").applyInArrow(gather, BLOCK)
