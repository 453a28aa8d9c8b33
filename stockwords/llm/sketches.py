"""Document fingerprints that tell how much of one text another contains.

A fingerprint keeps every shingle hash below a fixed fraction of the hash range,
so its size follows the text's and a short text's containment in a long one can
be estimated, which fixed-size sketches cannot do.  The ``LEAST`` smallest hashes
are kept in any case: a short text is then compared exactly.  The fingerprint of
several texts together is ``merge`` of theirs.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwords.llm.shingles import shingle_hashes

SHINGLE_WORDS = 5
KEPT_FRACTION = 1 / 16
LEAST = 64
BOUND = np.uint64(int(KEPT_FRACTION * (1 << 64)))


def keep(hashes: np.ndarray) -> np.ndarray:
    """The distinct hashes that a fingerprint retains, in order."""
    hashes = np.unique(hashes)
    return hashes[:max(LEAST, int(np.searchsorted(hashes, BOUND)))]


def sketch(text: str | None) -> np.ndarray:
    return keep(shingle_hashes(text, SHINGLE_WORDS))


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of two texts' shingles together."""
    return keep(np.concatenate([a, b]))


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the smaller text's shingles that the other has, 0 to 1.

    Only hashes below both sketches' bounds are compared.  Two texts without
    words are alike (1), a text with words and one without are not (0).  Nor are
    texts of which one has no hash to compare: too short a part is shared to show.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    # A sketch of fewer than LEAST hashes holds all of its text's.
    bound = min((max(x[-1], BOUND) for x in (a, b) if len(x) >= LEAST), default=np.uint64(2 ** 64 - 1))
    a, b = (x[:np.searchsorted(x, bound, "right")] for x in (a, b))
    return len(np.intersect1d(a, b, assume_unique=True)) / max(1, min(len(a), len(b)))


def as_text(hashes: np.ndarray) -> str:
    """The sketch as base64 of little-endian 64-bit numbers."""
    return base64.b64encode(hashes.astype("<u8").tobytes()).decode()


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as much of the start of ``following``."""
    n = len(text) // 4
    return text[:len(text) - n] + following[:n]


def compare_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint each text, the next document's, and a mixture of both, in order of id.

    Returns ``id_col``, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next.  The last document's next is the first.  Null texts
    count as empty; null ids come first; rows that share an id follow each other.

    Texts move once, into ranges of ids.  The first document of each range is also
    sent to the range before it, so every range can be worked through on its own.
    """
    spark = docs.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    cuts = keyed.select(F.col("_id").cast("double").alias("x")).approxQuantile("x", [i / n for i in range(1, n)], 1 / (4 * n))
    cuts = np.unique(np.array(cuts, np.float64))

    @F.arrow_udf("int")
    def range_of(ids: pa.Array) -> pa.Array:
        places = np.searchsorted(cuts, ids.cast(pa.float64(), safe=False).fill_null(-np.inf).to_numpy(zero_copy_only=False), "right")
        return pa.array(places.astype(np.int32))

    # One first document for each range: as many rows as partitions.
    firsts = keyed.select("_id", range_of("_id").alias("part")).groupBy("part").agg(
        F.min(F.struct(F.col("_id").isNotNull().alias("known"), "_id"))["_id"].alias("_id")).orderBy("part").collect()
    before = {row["_id"]: firsts[i - 1]["part"] for i, row in enumerate(firsts)}
    guests = spark.createDataFrame(list(before.items()), f"_first {docs.schema[id_col].dataType.simpleString()}, _before int")
    placed = keyed.withColumn("_part", range_of("_id")).join(F.broadcast(guests), F.col("_id").eqNullSafe(F.col("_first")), "left")
    own = F.struct(F.col("_part").alias("part"), F.lit(False).alias("guest"))
    guest = F.struct(F.col("_before").alias("part"), F.lit(True).alias("guest"))
    copies = F.when(F.col("_before").isNull(), F.array(own)).otherwise(F.array(own, guest))
    schema = (f"{id_col} {docs.schema[id_col].dataType.simpleString()}, n_chars long, edited_sha256 string, "
              "fingerprint string, edited_fingerprint string, near_edited double, near_next double")
    return (placed.select("_id", "_text", F.inline(copies)).repartitionById(n, F.col("part"))
            .sortWithinPartitions("part", "guest", "_id", "_text").mapInArrow(_compared, schema))


COMPARED = ["_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of one range in order, then the first document of the next range as a guest."""
    previous = None
    for batch in batches:
        rows = []
        ids = batch.column("_id")
        for doc, text, guest in zip(ids, batch.column("_text").to_pylist(), batch.column("guest").to_pylist()):
            text = text or ""
            own = sketch(text)
            if previous:
                old_doc, old_text, old = previous
                mixed = edited(old_text, text)
                new = sketch(mixed)
                rows.append((old_doc.as_py(), len(old_text), hashlib.sha256(mixed.encode()).hexdigest(),
                             as_text(old), as_text(new), likeness(old, new), likeness(old, own)))
            previous = None if guest else (doc, text, own)
            if guest:
                break
        if rows:
            types = [ids.type, pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], COMPARED)
