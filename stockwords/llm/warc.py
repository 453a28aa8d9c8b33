"""WARC archives as a Spark data source, read in parallel from any byte.

Archives are gzip members of one or more records each.  A reading task gets a
byte range, scans it for the gzip magic, takes a candidate for a member only if its
beginning decodes to the headers of a record, and owns the members that start in
its range.  So large archives split.  Members follow each other without gaps; where
none starts behind another, the archive is damaged and reading fails.

Writing takes the columns record_id, uri, payload, payload_bytes, payload_sha1
(hexadecimal) and refers_to.  A row with refers_to becomes a revisit record that
points at an equal payload instead of repeating it; its HTTP header keeps the
payload's length.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader

from stockwords.llm.part_files import BlockReader, ByteRange, PartWriter, list_files, open_file

SUFFIX = ".warc.gz"
MAGIC = b"\x1f\x8b\x08"
READ = 1 << 14
SPLIT_BYTES = 32 << 20
BATCH_BYTES = 8 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URI_CHARACTERS = "%/:=&?~#+!$,;'@()*[]"
RECORD = ("record_id string, record_type string, refers_to string, uri string, "
          "payload_digest string, payload_bytes long, payload binary")


def record(row: dict, date: str) -> bytes:
    """One gzip member holding the response or revisit record of ``row``."""
    revisit = row["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n"
    block = http.encode() + (b"" if revisit else row["payload"])
    digest = base64.b32encode(bytes.fromhex(row["payload_sha1"])).decode()
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(row["uri"] or "", safe=URI_CHARACTERS) or None,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": f"<{row['refers_to']}>" if revisit else None,
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items() if value is not None)
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def headers(data: bytes) -> dict[str, str]:
    """Header fields by lower-case name."""
    fields = re.findall(r"^([^:\s]+):[ \t]*(.*?)\r?$", data.decode("utf-8", "replace"), re.MULTILINE)
    return {name.lower(): value for name, value in fields}


def parse(content: bytes) -> tuple:
    """The values of ``RECORD`` for one decoded record.

    Length and digest are those of the payload as read; only revisits, which have
    none, take them from the headers.
    """
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = headers(head)
    block = rest[:int(fields["content-length"])]
    payload, length = block, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        length = int(headers(http).get("content-length", len(payload)))
    revisit = fields["warc-type"] == "revisit"
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if not revisit:
        length, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    strip = lambda value: value and value.strip("<>")
    return (strip(fields.get("warc-record-id")), fields["warc-type"], strip(fields.get("warc-refers-to")),
            fields.get("warc-target-uri"), digest, length, None if revisit else payload)


def next_record(file: BlockReader, start: int, end: int) -> int | None:
    """Offset of the first record that starts in ``[start, end)``."""
    while start < end:
        data = file.read_at(READ, start)
        at = data.find(MAGIC)
        if at < 0:
            start += max(1, len(data) - len(MAGIC) + 1)
            continue
        start += at
        if start >= end:
            break
        if starts_record(file, start):
            return start
        start += 1
    return None


def starts_record(file: BlockReader, start: int) -> bool:
    """Whether the bytes from ``start`` on decode to the headers of a record."""
    unpacker, at, head = zlib.decompressobj(31), start, b""
    try:
        while b"\r\n\r\n" not in head:
            data = file.read_at(4096, at)
            head += unpacker.decompress(unpacker.unconsumed_tail + data, 4096)
            at += len(data)
            if not head.startswith(b"WARC/") or not data or unpacker.eof:
                break
    except zlib.error:
        return False
    return head.startswith(b"WARC/") and {"warc-type", "content-length"} <= headers(head.partition(b"\r\n\r\n")[0]).keys()


def records_in(content: bytes) -> Iterator[bytes]:
    """The records of a decoded member."""
    start = 0
    while start < len(content):
        end = content.index(b"\r\n\r\n", start) + 4
        stop = end + int(headers(content[start:end])["content-length"]) + 4
        yield content[start:stop]
        start = stop


def read_member(file: BlockReader, start: int) -> tuple[bytes, int]:
    """Decoded gzip member at ``start`` and the offset behind it."""
    unpacker, out, at = zlib.decompressobj(31), [], start
    while not unpacker.eof:
        data = file.read_at(READ, at)
        if not data:
            raise ValueError(f"the record at byte {start} is cut off")
        out.append(unpacker.decompress(data))
        at += len(data)
    return b"".join(out), at - len(unpacker.unused_data)


class WarcReader(DataSourceReader):
    def __init__(self, options: dict):
        self.folder, self.split = options["path"], int(options.get("splitBytes", SPLIT_BYTES))

    def partitions(self) -> list[ByteRange]:
        ranges = [ByteRange(f.path, start, min(start + self.split, f.size))
                  for f in list_files(self.folder, SUFFIX) for start in range(0, f.size, self.split)]
        return ranges or [ByteRange("", 0, 0)]

    def read(self, partition: ByteRange) -> Iterator[pa.RecordBatch]:
        if not partition.path:
            return
        with open_file(self.folder, partition.path) as stored:
            file, rows, size = BlockReader(stored), [], 0
            at = next_record(file, partition.start, partition.end)
            if at != 0 and partition.start == 0:
                raise ValueError(f"{partition.path} doesn't start with a record")
            while at is not None:
                content, behind = read_member(file, at)
                rows.extend(map(parse, records_in(content)))
                size += len(content)
                if file.read_at(1, behind) and not starts_record(file, behind):
                    raise ValueError(f"no record starts at byte {behind} of {partition.path}")
                at = behind if behind < partition.end else None
                if size > BATCH_BYTES or at is None:
                    yield self.batch(rows)
                    rows, size = [], 0

    @staticmethod
    def batch(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.string()] * 5 + [pa.int64(), pa.binary()]
        names = [part.split(" ")[0] for part in RECORD.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


class WarcWriter(PartWriter):
    def __init__(self, folder: str):
        super().__init__(folder)
        self.date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def parts(self, batches):
        rows = (row for batch in batches for small in range(0, batch.num_rows, 256) for row in batch.slice(small, 256).to_pylist())
        if (first := next(rows, None)) is not None:
            yield f"part-{uuid.uuid4().hex}{SUFFIX}", (record(row, self.date) for row in (r for part in ([first], rows) for r in part))


class WarcSource(DataSource):
    """``spark.dataSource.register(WarcSource)``, then format ``warc`` with a folder as path."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORD

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def records(pages: DataFrame, id_col: str = "page_id", uri_col: str = "url", payload_col: str = "html",
            least_bytes: int = 0) -> DataFrame:
    """Rows to write: of equal payloads of at least ``least_bytes``, all but that of smallest id revisit it.

    Null payloads count as empty.  Digests are grouped before anything is joined,
    and the join back is on page id and digest, so one payload on a third of all pages
    does not gather in one task, and pages that share an id keep their own payloads.
    Rows without an id are never revisits.
    """
    payload = F.encode(F.coalesce(payload_col, F.lit("")), "utf-8")
    own = pages.select(F.col(id_col).alias("_id"), F.sha1(payload).alias("sha1"), F.octet_length(payload).alias("bytes"))
    first = (own.where(F.col("bytes") >= least_bytes).groupBy("sha1")
             .agg(F.min("_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    repeats = own.where(F.col("bytes") >= least_bytes).join(first, "sha1").where("_id != first").select("_id", "sha1", "first").distinct()
    urn = lambda column: F.concat(F.lit("urn:page:"), column.cast("string"))
    return pages.join(repeats, (pages[id_col] == repeats["_id"]) & (F.sha1(payload) == repeats["sha1"]), "left").select(
        urn(pages[id_col]).alias("record_id"), pages[uri_col].alias("uri"),
        F.when(repeats["first"].isNull(), payload).alias("payload"),
        F.octet_length(payload).cast("long").alias("payload_bytes"), F.sha1(payload).alias("payload_sha1"),
        urn(repeats["first"]).alias("refers_to"))
