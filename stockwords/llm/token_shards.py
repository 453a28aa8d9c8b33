"""Token ids written in training order, as binary shards of fixed-length rows.

A training run reads its data once, in random order, and must be able to stop
and go on.  So the order is fixed when the data is written.  Every document gets
a number, and a keyed Feistel permutation of these numbers gives its token
sequence a global slot: no random column, no sort of the whole corpus, and the
same order again from the same key.  Equal ranges of slots go to one partition
each, which writes the ids in slot order as rows of a fixed number of ids.  Row n
of a shard starts at byte n times the row size, so reading is sequential and goes
on from any row.

Text moves once and is tokenized once, behind the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader

from stockwords.llm.part_files import ByteRange, PartWriter, list_files, open_file
from stockwords.llm.tokens import token_bytes

SUFFIX = ".tokens"
ROW_IDS = 2048
PADDING = 0xFFFF  # fills the last row of a shard; not an id
ROUNDS = 4
READ_ROWS = 1024


def permute(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed permutation of 0 to ``size`` - 1, applied to ``numbers``.

    A Feistel network permutes the next larger power of four; a result outside
    the range is permuted again until it lies inside.
    """
    half = np.uint64(max(1, -(-(size - 1).bit_length() // 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.default_rng(key).integers(1, 1 << 63, ROUNDS, np.uint64) | np.uint64(1)
    result = numbers.astype(np.uint64)
    todo = np.arange(len(result))
    while len(todo):
        left, right = result[todo] >> half, result[todo] & mask
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ mixed >> np.uint64(32)) * k
            left, right = right, left ^ (mixed >> np.uint64(40) & mask if half <= 24 else mixed >> np.uint64(64) - half)
        result[todo] = left << half | right
        todo = todo[result[todo] >= size]
    return result.astype(np.int64)


def training_slots(docs: DataFrame, key: int) -> tuple[Column, int]:
    """A column with each row's slot, and the number of rows.

    ``docs`` must give the same rows in the same partitions each time it is
    read, as a table does.  The driver receives one count per partition.
    """
    counts = {r["part"]: r["count"] for r in docs.groupBy(F.spark_partition_id().alias("part")).count().collect()}
    size = sum(counts.values())
    sizes = np.array([counts.get(i, 0) for i in range(max(counts, default=-1) + 1)], np.int64)
    before = np.cumsum(sizes) - sizes

    @F.arrow_udf("long")
    def slot(rows: pa.Array) -> pa.Array:
        part, row = rows.to_numpy() >> 33, rows.to_numpy() & (1 << 33) - 1
        if len(part) and (part.max() >= len(sizes) or (row >= sizes[part]).any()):
            raise ValueError("the table's partitions changed between two reads; write it to storage first")
        return pa.array(permute(before[part] + row, size, key))

    return slot(F.monotonically_increasing_id()), size


def write_shards(docs: DataFrame, output: str, rank_file: str, text_col: str = "text", key: int = 0,
                 shards: int | None = None, row_ids: int = ROW_IDS) -> None:
    """Write the ids of ``text_col``, each text followed by id 0, to ``output`` in permuted order.

    Without ``shards`` there are as many as shuffle partitions.  Null and empty
    texts give their end id only.  An empty table writes nothing.
    """
    shards = shards or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slot, size = training_slots(docs, key)
    ordered = (docs.select(F.col(text_col).alias("text"), slot.alias("slot"))
               .withColumn("shard", F.floor(F.col("slot") * shards / max(size, 1)).cast("int"))
               .repartitionById(shards, F.col("shard")).sortWithinPartitions("slot"))
    docs.sparkSession.dataSource.register(TokenShards)
    (ordered.select("shard", token_bytes("text", rank_file).alias("tokens")).write.format(TokenShards.name())
     .option("rowIds", row_ids).mode("append").save(output))


class ShardWriter(PartWriter):
    def __init__(self, options: dict):
        super().__init__(options["path"])
        self.row_ids = int(options.get("rowIds", ROW_IDS))

    def parts(self, batches):
        first = next((batch for batch in batches if batch.num_rows), None)
        if first is not None:
            yield f"shard-{first.column('shard')[0].as_py():06d}{SUFFIX}", self.rows(first, batches)

    def rows(self, first: pa.RecordBatch, batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        """16-bit ids of all texts, filled up to a whole number of rows."""
        n = 0
        for batch in (b for part in ([first], batches) for b in part):
            for tokens in batch.column("tokens"):
                ids = np.frombuffer(tokens.as_buffer(), "<u4")
                if ids.max(initial=0) >= PADDING:
                    raise ValueError(f"token id {ids.max()} does not fit into 16 bits")
                n += len(ids)
                yield ids.astype("<u2").tobytes()
        yield np.full(-n % self.row_ids, PADDING, "<u2").tobytes()


class ShardReader(DataSourceReader):
    def __init__(self, options: dict):
        self.folder, self.row_ids = options["path"], int(options.get("rowIds", ROW_IDS))
        self.start = int(options.get("start", 0))

    def partitions(self) -> list[ByteRange]:
        """One range per shard, in bytes counted from the first shard's start."""
        ranges, at = [], 0
        for file in list_files(self.folder, SUFFIX):
            if at + file.size > self.start * self.row_ids * 2:
                ranges.append(ByteRange(file.path, at, at + file.size))
            at += file.size
        return ranges or [ByteRange("", 0, 0)]

    def read(self, partition: ByteRange) -> Iterator[pa.RecordBatch]:
        if not partition.path:
            return
        stride = self.row_ids * 2
        with open_file(self.folder, partition.path) as file:
            for row in range(max(self.start, partition.start // stride), partition.end // stride, READ_ROWS):
                data = np.frombuffer(file.read_at(READ_ROWS * stride, row * stride - partition.start), "<u2").reshape(-1, self.row_ids)
                tokens = [ids[ids != PADDING].astype("<u4").tobytes() for ids in data]
                shard = partition.path.rpartition("/")[2].removesuffix(SUFFIX)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + len(data))), pa.array([shard] * len(data)), pa.array(tokens, pa.binary())],
                    ["row", "shard", "tokens"])


class TokenShards(DataSource):
    """Format ``token_shards``; option ``start`` begins at a row, counted over all shards."""

    @classmethod
    def name(cls) -> str:
        return "token_shards"

    def schema(self) -> str:
        return "row long, shard string, tokens binary"

    def reader(self, schema) -> ShardReader:
        return ShardReader(self.options)

    def writer(self, schema, overwrite: bool) -> ShardWriter:
        return ShardWriter(self.options)
