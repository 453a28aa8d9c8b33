"""SimHash near-duplicates: texts whose 64-bit fingerprints differ in a few bits.

A fingerprint is the bitwise majority over the hashes of a text's shingles.
Equal fingerprints are first reduced to one row.  The 64 bits are then cut into
``max_distance + 2`` blocks: two fingerprints within the distance agree on at
least two of them, so they meet in the group of some pair of blocks, where their
distance is verified.  Within a group, links are kept until its fingerprints
hang together and no further, so a dense group gives about as many links as it
has members instead of all its pairs.  Connected components over the links give
the groups of near-duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwords.llm.batches import strings
from stockwords.operators.components import connected_components
from stockwords.llm.shingles import shingle_hashes
from stockwords.sources.storage import ensure_checkpoint_dir

BATCH = 1 << 16


def majority(hashes: np.ndarray) -> int:
    """The signed 64-bit number whose bits are set in over half of ``hashes``."""
    counts = sum(np.unpackbits(hashes[i:i + BATCH].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                 .sum(axis=0, dtype=np.int64) for i in range(0, len(hashes), BATCH))
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def text_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Fingerprint of one text; zero if it has no word."""
    hashes = shingle_hashes(text, shingle_words)
    return majority(hashes) if len(hashes) else 0


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """``text_fingerprint`` of a column, as a signed long."""
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array((text_fingerprint(t, shingle_words) for t in strings(texts)), pa.int64())

    return of(text)


def as_hex(fingerprint: Column | str) -> Column:
    """16 lower-case hexadecimal digits of a fingerprint."""
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """One row per document: ``id_col``, fingerprint, component_id.

    ``component_id`` is the smallest id among the documents that can be reached
    over links of at most ``max_distance`` differing bits, the document's own
    included.  Null and blank texts have fingerprint zero and link like others.
    Repeated rows stay repeated; null ids share the component but never name it.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    # The fingerprints are read three times below; computing them costs far more than storing them.
    prints = docs.select(F.col(id_col).alias("_id"), fingerprint(text_col, shingle_words).alias("fp")).checkpoint()
    classes = prints.groupBy("fp").agg(F.min("_id").alias("first"))
    members = connected_components(links(classes.select("fp"), max_distance))
    rooted = classes.join(members.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "root", F.coalesce("root", "fp"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(smallest, "root").select("fp", "component_id")
    return prints.join(named, "fp").select(F.col("_id").alias(id_col), F.col("fp").alias("fingerprint"), "component_id")


def links(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Pairs (a, b) of fingerprints that join up all pairs within ``max_distance`` bits."""
    edges = np.linspace(0, 64, max_distance + 3).astype(int)
    blocks = [F.shiftrightunsigned("fp", int(a)).bitwiseAND((1 << int(b - a)) - 1) for a, b in zip(edges, edges[1:])]
    widths = np.diff(edges)
    keys = [F.lit(n) * (1 << 52) + blocks[i] * (1 << int(widths[j])) + blocks[j]
            for n, (i, j) in enumerate(combinations(range(len(blocks)), 2))]
    groups = distinct.select("fp", F.explode(F.array(*keys)).alias("key"))
    return (groups.repartition("key").sortWithinPartitions("key")
            .mapInArrow(partial(group_links, max_distance=max_distance), "a long, b long").distinct())


def group_links(batches: Iterator[pa.RecordBatch], max_distance: int) -> Iterator[pa.RecordBatch]:
    """Links within each key's group; rows come in order of key."""
    fp, key = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        fp = np.concatenate([fp, batch.column("fp").to_numpy()])
        key = np.concatenate([key, batch.column("key").to_numpy()])
        if len(key) and key[0] != key[-1]:
            whole = int(np.searchsorted(key, key[-1]))
            yield from _links(fp[:whole], key[:whole], max_distance)
            fp, key = fp[whole:], key[whole:]
    yield from _links(fp, key, max_distance)


def _links(fp: np.ndarray, key: np.ndarray, max_distance: int) -> Iterator[pa.RecordBatch]:
    """Compare every row with the row 1, 2, ... places on while any is in the same group.

    ``label`` tells rows that found links already join; a pair of them is skipped.
    """
    rows = np.arange(len(fp))
    label = rows.copy()
    last = np.searchsorted(key, key, "right") - 1
    step = 1
    rows = rows[rows + step <= last]
    while len(rows):
        near = np.bitwise_count((fp[rows] ^ fp[rows + step]).view(np.uint64)) <= max_distance
        a = rows[near]
        a = a[label[a] != label[a + step]]
        if len(a):
            yield pa.RecordBatch.from_arrays([pa.array(fp[a]), pa.array(fp[a + step])], ["a", "b"])
            label[a + step] = label[a]
            while (label[label] != label).any():
                label = label[label]
        step += 1
        rows = rows[rows + step <= last[rows]]
