"""The trie of conversation prefixes: which beginnings conversations share, and what sharing saves.

A conversation becomes a path: 20 bytes for each turn, 16 of the hash of role and
text and 4 of the text's length.  Texts themselves are read once and go no further.

1. Paths are sorted into ranges.  The first path of each range is a splitter.  A
   prefix whose conversations lie in several ranges must begin the splitters between
   them, so the trie of the splitter paths, the skeleton, holds all such prefixes.
   It has at most one path per range and is sent to all tasks.
2. Each range is read in order with one open node per turn.  Nodes outside the
   skeleton are finished where they are.
3. Of skeleton nodes each range gives its share; the shares are added up, and then
   from the leaves of the skeleton to its root.

Conversations with equal turns are sorted by id, so a beginning or a whole
conversation that a third of all rows repeat is spread over many ranges.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwords.sources.storage import ensure_checkpoint_dir

TURN = 20  # bytes of a turn in a path
TIE = 64  # characters of a text that order turns of equal number and role
CHUNK = 5_000  # ids that are hashed together
BATCH = 10_000
NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string")
SHARE = "node int, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, first long, ids string"


def turn_paths(conversations: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
               text_col: str = "text") -> DataFrame:
    """``conv_id, path``: one row per conversation, its turns in order of ``turn_col``, null first.

    Null roles and texts count as empty.  Turns of equal number are ordered by role,
    then by the beginning of their text.  Rows without a conversation id are left out.
    """
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    digest = F.substring(F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(" "), role, text), 256), 1, 32)
    turn = F.concat(digest, F.lpad(F.hex(F.octet_length(text)), 8, "0"))
    turns = conversations.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).alias("conv_id"),
        F.struct(F.col(turn_col).alias("turn"), role.alias("role"), F.substring(text, 1, TIE).alias("start"), turn.alias("key")).alias("_turn"))
    ordered = F.array_sort(F.collect_list("_turn"))
    return turns.groupBy("conv_id").agg(F.unhex(F.array_join(ordered["key"], "")).alias("path"))


def first_turns(path: Column | str, n: Column | int) -> Column:
    return F.substring(path, F.lit(1), F.lit(n) * TURN if isinstance(n, int) else n * TURN)


def later_turns(path: Column | str, n: Column) -> Column:
    """The turns behind the first ``n``."""
    return F.substring(path, n * TURN + 1, F.octet_length(path))


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common at their beginning."""
    low, high = 0, min(len(a), len(b)) // TURN
    while low < high:
        middle = (low + high + 1) // 2
        if a[low * TURN:middle * TURN] == b[low * TURN:middle * TURN]:
            low = middle
        else:
            high = middle - 1
    return low


@dataclass
class Skeleton:
    """The trie of the splitter paths: node numbers by splitter and depth, and each node's parent."""

    splitters: list[bytes]
    nodes: list[list[int]] = field(default_factory=list)
    parents: list[int] = field(default_factory=lambda: [-1])
    depths: list[int] = field(default_factory=lambda: [0])
    lengths: list[int] = field(default_factory=lambda: [0])
    conv_ids: list[int] = field(default_factory=list)  # known once the shares are added up

    def __post_init__(self):
        last, path = b"", [0]
        for splitter in self.splitters:
            path = path[:shared_turns(last, splitter) + 1]
            for depth in range(len(path), len(splitter) // TURN + 1):
                self.parents.append(path[-1])
                self.depths.append(depth)
                self.lengths.append(text_bytes(splitter, depth))
                path.append(len(self.parents) - 1)
            self.nodes.append(path)
            last = splitter

    def along(self, path: bytes) -> list[int]:
        """The skeleton's nodes from the root on along ``path``."""
        i = bisect_right(self.splitters, path)
        near = [(shared_turns(self.splitters[j], path), j) for j in (i - 1, i) if 0 <= j < len(self.splitters)]
        depth, j = max(near, default=(0, -1))
        return self.nodes[j][:depth + 1] if near else [0]


def text_bytes(path: bytes, depth: int) -> int:
    """UTF-8 bytes in the text of turn ``depth`` (from 1) of a path."""
    return int.from_bytes(path[depth * TURN - 4:depth * TURN], "big")


class Open:
    """A node whose conversations are being read."""

    __slots__ = ("node", "bytes", "first", "convs", "children", "leaves", "saved", "ends", "waiting")

    def __init__(self, node: int | None, length: int):
        self.node, self.bytes, self.first = node, length, None
        self.convs = self.children = self.leaves = self.saved = 0
        self.ends, self.waiting = None, []


def closed_nodes(batches: Iterator[pa.RecordBatch], skeleton: Skeleton) -> Iterator[tuple[int, Open, Open | None]]:
    """Depth, node and parent of every node that a sorted range holds, children first.

    Conversations that end at a node are handed over through its ``ends``, a list of
    ids in order, which the caller may empty at any time.
    """
    opened, last = [Open(0, 0)], b""
    for batch in batches:
        for conv, path in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            shared = shared_turns(last, path)
            while len(opened) > shared + 1:
                yield close(opened)
            length = len(path) // TURN
            if length > shared:
                known = skeleton.along(path)
                for depth in range(shared + 1, length + 1):
                    opened.append(Open(known[depth] if depth < len(known) else None, text_bytes(path, depth)))
            end = opened[-1]
            end.convs += 1
            end.first = conv if end.first is None else min(end.first, conv)
            end.ends = end.ends or []
            end.ends.append(conv)
            if len(end.ends) >= CHUNK:
                yield length, end, end  # not closed: only to hand over its ids
            last = path
    while opened[-1].convs or len(opened) > 1:
        yield close(opened)
        if not opened:
            return


def close(opened: list[Open]) -> tuple[int, Open, Open | None]:
    """Take the deepest node off and add it to its parent."""
    node = opened.pop()
    parent = opened[-1] if opened else None
    if node.node is None:
        node.leaves = node.leaves or 1
        node.saved += (node.convs - 1) * node.bytes
        parent.children += 1
        parent.leaves += node.leaves
        parent.saved += node.saved
    if parent:
        parent.convs += node.convs
        parent.first = node.first if parent.first is None else min(parent.first, node.first)
    return len(opened), node, parent


def in_batches(rows: Iterator[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    types = {"int": pa.int32(), "long": pa.int64(), "string": pa.string()}
    names, kinds = zip(*(column.split(" ") for column in schema.split(", ")))
    waiting = []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, types[k]) for c, k in zip(zip(*waiting), kinds)], list(names))

    for row in rows:
        waiting.append(row)
        if len(waiting) >= BATCH:
            yield batch()
            waiting = []
    if waiting:
        yield batch()


def skeleton_shares(batches: Iterator[pa.RecordBatch], skeleton: Skeleton) -> Iterator[tuple]:
    """``SHARE`` rows: what a range adds to each skeleton node, and the ids that end there, in pieces."""
    for _, node, parent in closed_nodes(batches, skeleton):
        if node.node is not None and node.ends:
            yield node.node, None, 0, 0, 0, 0, node.ends[0], ",".join(map(str, node.ends))
        node.ends = None
        if node.node is not None and node is not parent:
            yield node.node, node.first, node.convs, node.children, node.leaves, node.saved, None, None


def finished_nodes(batches: Iterator[pa.RecordBatch], skeleton: Skeleton) -> Iterator[tuple]:
    """``NODE`` rows of the nodes that lie in one range."""
    digests = {}
    for depth, node, parent in closed_nodes(batches, skeleton):
        if node.node is None and node.ends:
            text = ",".join(map(str, node.ends)).encode()
            if id(node) in digests:
                text = b"," + text
            digests.setdefault(id(node), hashlib.sha256()).update(text)
        node.ends = None
        if node is parent:
            continue
        yield from ((*child[:2], node.first, *child[2:]) for child in node.waiting)
        if node.node is None:
            digest = digests.pop(id(node), None) or hashlib.sha256()
            row = node.first, depth, node.convs, node.children, node.leaves, node.saved, digest.hexdigest()
            if parent.node is None:
                parent.waiting.append(row)
            else:
                yield *row[:2], skeleton.conv_ids[parent.node], *row[2:]


def hashed_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str]]:
    """``node, ends_sha256`` from pieces of ids in order of node and first id."""
    current, digest = None, None
    for batch in batches:
        for node, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
            if node != current:
                if digest:
                    yield current, digest.hexdigest()
                current, digest = node, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
    if digest:
        yield current, digest.hexdigest()


def prefix_trie(paths: DataFrame) -> DataFrame:
    """One row per node of the trie of ``paths (conv_id, path)``: the columns of ``NODE``.

    A node is a distinct sequence of first turns; the root has none.  ``conv_id`` is the
    smallest id among its conversations, n_convs their number; n_leaves counts the
    childless nodes of its subtree, itself included.  saved_tokens adds up, over the
    subtree, the bytes that need no second pass: the last text's UTF-8 length for each
    conversation but one.  ends_sha256 is the hash of the comma-joined ids of the
    conversations that end there.  Such ids are hashed one after the other, as SHA-256
    demands, in pieces that need little memory.  No conversations give no rows.

    Runs jobs for the sorted ranges and the skeleton; the rest waits for an action.
    """
    ensure_checkpoint_dir(paths.sparkSession)
    # Stored, because the splitters must be those of the very ranges that are read later.
    ranges = (paths.select("conv_id", "path").repartitionByRange("path", "conv_id")
              .sortWithinPartitions("path", "conv_id").checkpoint())
    firsts = ranges.groupBy(F.spark_partition_id().alias("range")).agg(F.min("path").alias("path")).collect()
    skeleton = Skeleton(sorted({bytes(row["path"]) for row in firsts}))
    shares = ranges.mapInArrow(lambda batches: in_batches(skeleton_shares(batches, skeleton), SHARE), SHARE).checkpoint()
    ends = (shares.where("ids is not null").select("node", "first", "ids").repartition("node").sortWithinPartitions("node", "first")
            .mapInArrow(lambda batches: in_batches(hashed_ends(batches), "node int, ends_sha256 string"), "node int, ends_sha256 string"))
    added = {row["node"]: row for row in shares.where("ids is null").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens"))).collect()}
    nodes = [[added[i][c] for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")] for i in range(len(added))]
    skeleton.conv_ids = [added[i]["conv_id"] for i in range(len(added))]
    for i in reversed(range(len(nodes))):
        nodes[i][2] = nodes[i][2] or 1
        nodes[i][3] += (nodes[i][0] - 1) * skeleton.lengths[i]
        if i:
            parent = nodes[skeleton.parents[i]]
            parent[1], parent[2], parent[3] = parent[1] + 1, parent[2] + nodes[i][2], parent[3] + nodes[i][3]
    shared = paths.sparkSession.createDataFrame(
        [(i, skeleton.conv_ids[i], skeleton.depths[i], skeleton.conv_ids[skeleton.parents[i]] if i else None, *row) for i, row in enumerate(nodes)],
        "node int, " + NODE.rsplit(", ", 1)[0])
    shared = shared.join(ends, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())))
    local = ranges.mapInArrow(lambda batches: in_batches(finished_nodes(batches, skeleton), NODE), NODE)
    return shared.drop("node").unionByName(local)
