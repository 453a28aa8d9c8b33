"""Packing documents into as few fixed-length token sequences as possible.

Only documents longer than a sequence are cut.  The rest is bin packing, solved
on the histogram of piece lengths, whose size depends on the sequence length
and not on the number of documents:

1. Linear grouping: the large lengths, in order, form groups of equal numbers
   of pieces, and each length is rounded up to the longest of its group.
2. The few rounded sizes that remain have few ways to fill a sequence.  Column
   generation finds the mix of these configurations that needs the fewest
   sequences.
3. Actual pieces take the places of the rounded ones, which leaves room over.
4. Small pieces, and large ones left by rounding the mix down, go by best fit,
   longest first, into the fullest sequences that still hold them.

The outcome is a table of a few thousand runs: "pieces k to l of this length
go to these sequences at this offset".  Each piece finds its place from its
number among the pieces of its length, so no task sees more than its share,
even when most pieces have one length.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwords.llm.tokens import token_count
from stockwords.sources.storage import ensure_checkpoint_dir

GROUPS = 160
SALTS = 64


def cut_pieces(docs: DataFrame, tokens: str = "tokens", capacity: int = 2048) -> DataFrame:
    """One row per piece: the other columns of ``docs``, piece, start, length, tokens.

    A document of at most ``capacity`` ids is one piece.  A longer one is cut
    into pieces of ``capacity``, of which the first may be shorter.
    """
    n = token_count(tokens)
    first = F.when(n > 0, (n - 1) % capacity + 1).otherwise(F.lit(0))
    pieces = F.transform(
        F.sequence(F.lit(0), F.greatest(F.ceil(n / capacity).cast("int") - 1, F.lit(0))),
        lambda i: F.struct(
            i.alias("piece"),
            F.when(i == 0, 0).otherwise(first + (i - 1) * capacity).cast("long").alias("start"),
            F.when(i == 0, first).otherwise(capacity).cast("long").alias("length")))
    rest = [c for c in docs.columns if c not in (tokens, "piece", "start", "length")]
    return (docs.select(*rest, F.col(tokens).alias("_ids"), F.inline(pieces))
            .select(*rest, "piece", "start", "length",
                    F.substring(F.col("_ids"), F.col("start").cast("int") * 4 + 1, F.col("length").cast("int") * 4)
                    .alias("tokens")))


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with sequence_id and offset: its place in a sequence of ``capacity`` ids.

    ``pieces`` needs a column length of 1 to ``capacity`` and is read several
    times, so it is checkpointed first; keep token columns out of it and join
    them later where they are needed.  Pieces of a sequence follow each other
    without gaps from offset 0.  An empty table gives an empty table.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    kept = pieces.withColumn("_salt", F.pmod(F.xxhash64(*pieces.columns), F.lit(SALTS))).checkpoint()
    counts = kept.groupBy("length", "_salt").agg(F.count("*").alias("n"))
    by_length = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = counts.select("length", "_salt", (F.sum("n").over(
        Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"))
    number = F.row_number().over(Window.partitionBy("length", "_salt").orderBy(*pieces.columns)) - 1
    place = plan(by_length, capacity).place(F.col("length"), F.col("_number"))
    # At most SALTS counts for each possible length.
    return (kept.withColumn("_number", number).join(F.broadcast(before), ["length", "_salt"])
            .withColumn("_number", F.col("_number") + F.coalesce("_before", F.lit(0)))
            .withColumn("_place", place)
            .select(*pieces.columns, F.col("_place.sequence_id"), F.col("_place.offset")))


@dataclass
class Plan:
    """Runs of equally long pieces and the sequences that take them."""

    capacity: int
    sequences: int = 0
    placed: dict[int, int] = field(default_factory=lambda: defaultdict(int))
    runs: list[tuple[int, int, int, int, int]] = field(default_factory=list)

    def put(self, length: int, first_sequence: int, sequences: int, each: int, offset: int) -> None:
        """Give the next ``sequences * each`` pieces of ``length`` to consecutive sequences."""
        self.runs.append((length, self.placed[length], first_sequence, each, offset))
        self.placed[length] += sequences * each

    def place(self, length: Column, number: Column) -> Column:
        """struct<sequence_id, offset> of the ``number``-th piece (from 0) of ``length``."""
        runs = np.array(sorted(self.runs), np.int64).reshape(-1, 5)
        starts = runs[:, 0] << 48 | runs[:, 1]

        @F.pandas_udf("sequence_id long, offset long")
        def found(length: pd.Series, number: pd.Series) -> pd.DataFrame:
            key = length.to_numpy(np.int64) << 48 | number.to_numpy(np.int64)
            size, start, sequence, each, offset = runs[np.searchsorted(starts, key, "right") - 1].T
            within = number.to_numpy(np.int64) - start
            return pd.DataFrame({"sequence_id": sequence + within // each, "offset": offset + within % each * size})

        return found(length, number)


def plan(counts: dict[int, int], capacity: int, groups: int = GROUPS) -> Plan:
    """Place ``counts[length]`` pieces of each length in as few sequences as found.

    Which lengths count as large is the scheme's free parameter: the fewer they
    are, the more pieces fill the room left by rounding.  The plan is cheap, so
    it is made for lengths over a quarter, a third and half of ``capacity``.
    """
    return min((grouped_plan(counts, capacity, groups, parts) for parts in (4, 3, 2)), key=lambda p: p.sequences)


def grouped_plan(counts: dict[int, int], capacity: int, groups: int, parts: int) -> Plan:
    """The plan in which lengths over ``capacity / parts`` (at most 4 parts) are large."""
    result = Plan(capacity)
    left = dict(counts)
    open_at: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room: (first sequence, sequences)
    rounded = equal_groups({n: c for n, c in counts.items() if parts * n > capacity}, groups)
    sizes = np.array([max(group) for group in rounded])
    for mix, sequences in configurations(sizes, np.array([sum(g.values()) for g in rounded]), capacity):
        # Sequences of one configuration, split where the actual length in a place changes.
        todo = [(result.sequences, sequences, 0)]
        result.sequences += sequences
        for group in mix:
            todo = [piece for first, n, used in todo for piece in take(result, rounded[group], left, first, n, used)]
        for first, n, used in todo:
            open_at[capacity - used].append((first, n))
    best_fit(result, left, open_at)
    return result


def take(result: Plan, group: dict[int, int], left: dict[int, int], first: int, n: int, used: int):
    """Put one piece of ``group``, longest first, into each of ``n`` sequences filled up to ``used``."""
    while n:
        length = max(group)
        m = min(n, group[length])
        result.put(length, first, m, 1, used)
        yield first, m, used + length
        left[length] -= m
        group[length] -= m
        if not group[length]:
            del group[length]
        first, n = first + m, n - m


def equal_groups(counts: dict[int, int], groups: int) -> list[dict[int, int]]:
    """Split pieces, ordered by length, into at most ``groups`` groups of equal cardinality."""
    size = max(1, -(-sum(counts.values()) // groups))
    result, room = [], 0
    for length in sorted(counts, reverse=True):
        n = counts[length]
        while n:
            if not room:
                result.append({})
                room = size
            m = min(n, room)
            result[-1][length] = m
            n, room = n - m, room - m
    return result


def configurations(sizes: np.ndarray, wanted: np.ndarray, capacity: int, rounds: int = 4000):
    """Ways to fill a sequence, each with how often to use it: (list of size indexes, times).

    Solves the covering program over all configurations by column generation
    and rounds it down, so at most ``wanted`` of a size is used.  Every size is
    over a quarter of ``capacity``: a configuration has at most three places.
    """
    k = len(sizes)
    if not k:
        return
    mixes = [[i] * int(capacity // sizes[i]) for i in range(k)]
    inverse = np.diag([1 / len(mix) for mix in mixes])
    amount = inverse @ wanted
    ascending = np.argsort(sizes, kind="stable")
    rest = capacity - sizes
    after_two = rest[:, None] - sizes[None, :]
    fits = np.searchsorted(sizes[ascending], rest, "right")
    fits_two = np.searchsorted(sizes[ascending], after_two, "right")
    for _ in range(rounds):
        worth = np.append(inverse.sum(axis=0), 0.0)
        # best[j]: the size of most worth among the j smallest; k stands for none.
        order = np.append(k, ascending)
        best = order[np.maximum.accumulate(np.where(
            worth[order] >= np.maximum.accumulate(worth[order]), np.arange(k + 1), 0))]
        pairs = worth[:k] + worth[best[fits]]
        triples = np.where(after_two >= 0, worth[:k, None] + worth[None, :k] + worth[best[fits_two]], 0)
        i, j = np.unravel_index(np.argmax(triples), triples.shape)
        one = int(np.argmax(pairs))
        mix = [i, j, best[fits_two[i, j]]] if triples[i, j] >= pairs[one] else [one, best[fits[one]]]
        mix = [int(x) for x in mix if x < k]
        if worth[mix].sum() <= 1 + 1e-9:
            break
        change = inverse[:, mix].sum(axis=1)
        ratio = np.where(change > 1e-9, amount / np.where(change > 1e-9, change, 1), np.inf)
        out = int(np.argmin(ratio))
        amount = np.maximum(amount - ratio[out] * change, 0)
        amount[out] = ratio[out]
        inverse[out] /= change[out]
        others = np.arange(k) != out
        inverse[others] -= np.outer(change[others], inverse[out])
        mixes[out] = mix
    remaining = wanted.copy()
    for mix, times in zip(mixes, amount):
        times = min([int(times + 1e-6), *(int(remaining[i]) // mix.count(i) for i in mix)])
        if times:
            np.subtract.at(remaining, mix, times)
            yield mix, times


def best_fit(result: Plan, left: dict[int, int], open_at: dict[int, list[tuple[int, int]]]) -> None:
    """Place the pieces in ``left``, longest first, each where the least room stays over."""
    rooms = [room for room in open_at if room]
    for length in sorted((n for n, c in left.items() if c), reverse=True):
        n = left[length]
        heap = [room for room in set(rooms) if room >= length and open_at[room]]
        heapq.heapify(heap)
        while n:
            if not heap:
                # No open sequence holds this length: start as many as it needs.
                each = result.capacity // length
                sequences = max(1, n // each)
                first, result.sequences, room = result.sequences, result.sequences + sequences, result.capacity
            else:
                room = heap[0]
                first, sequences = open_at[room].pop()
                if not open_at[room]:
                    heapq.heappop(heap)
            each = min(room // length, n)
            used = min(sequences, n // each)
            result.put(length, first, used, each, result.capacity - room)
            n -= used * each
            open_at[room - each * length].append((first, used))
            rooms.append(room - each * length)
            if used < sequences:
                open_at[room].append((first + used, sequences - used))
                rooms.append(room)
                if room not in heap:
                    heapq.heappush(heap, room)
        rooms = [room for room in set(rooms) if room and open_at[room]]
