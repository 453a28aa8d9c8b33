"""Removing runs of lines, and passages within lines, that repeat earlier text.

Lines are cut into pieces: at some ends of sentences and, where none comes for
long, behind words that their hash selects.  So equal passages have equal pieces,
whatever stands around them.  The method is winnowing over these pieces:

1. From each piece on, the shortest stretch of at least ``min_words`` words is
   hashed.  The smallest hash among ``WINDOW`` neighbours is their fingerprint, so
   shared passages that fill a window always share a fingerprint.  A stretch of
   whole lines is a window of its own, so no repeated run of lines is missed.
2. Each fingerprint is compared with its first occurrence in the corpus, by document
   id and then position, not with every other one.  A task compares repeats among
   its own rows itself, so of a line that a third of the documents share each task
   sends about one row.
3. A match is extended both ways by the pieces next to the two stretches;
   neighbouring fingerprints cover what lies further on.
4. The later run is deleted if it holds ``PASSAGE_WORDS`` words or consists of whole
   lines.  A piece is only ever deleted for an equal one at an earlier place, so one
   copy of everything stays.

A character of a script without spaces, such as Han, counts as a word.  Text is
compared without surrounding white space.  Blank lines are neither compared nor
deleted.  Runs with fewer words stay, as short lines recur by chance.  With which
earlier copy a task compares depends on how the rows are split; where copies
differ in what surrounds them, that can move an end of a deleted run by a piece.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwords.llm.batches import in_slices

MIN_WORDS = 8
PASSAGE_WORDS = 16
WINDOW = 3
LONG_PIECE = 20  # words; longer pieces are cut further
PARTS = 7  # words between such cuts on average
KNOWN = 50_000  # fingerprints that a task remembers; frequent ones are among the first it meets
# Thai to Lao, Burmese, Khmer, Japanese syllables and Han: scripts that write no spaces between words.
UNSPACED = "฀-໿က-႟ក-៿぀-ヿ㐀-䶿一-鿿豈-﫿\U00020000-\U0003ffff"
HAS_UNSPACED = re.compile(f"[{UNSPACED}]")
WORD = re.compile(f"[{UNSPACED}]|[^\\s{UNSPACED}]+")
# Only some letters, so that pieces hold a few sentences and their number stays low.
# The sign comes first because a search for a few characters is fast.
SENTENCE_END = re.compile("[.!?。！？](?:(?<=[agmsyéo][.!?]) |(?<=[。！？]))")
COLUMNS = "_sum int, hash long, start int, end int, before long, behind long, words int, known boolean"
FACTOR = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64


def count_words(text: str) -> int:
    return sum(1 for _ in WORD.finditer(text)) if HAS_UNSPACED.search(text) else len(text.split())


def has_unspaced(text: str) -> bool:
    return not text.isascii() and HAS_UNSPACED.search(text) is not None


def pieces(line: str, unspaced: bool) -> list[str]:
    """The pieces of a line, in order; together they are the line.

    ``unspaced`` may be False only if ``has_unspaced`` is False for the line, which
    callers find out once for a whole text.
    """
    found, start = [], 0
    for end in [*(m.end() for m in SENTENCE_END.finditer(line)), len(line)]:
        if end > start:
            sentence = line[start:end]
            if len(sentence) <= LONG_PIECE:
                found.append(sentence)
            elif unspaced and HAS_UNSPACED.search(sentence):
                found.extend(unspaced_parts(sentence))
            else:
                found.extend(parts(sentence))
            start = end
    return found


def unspaced_parts(sentence: str) -> list[str]:
    """``parts`` of a sentence in which characters count as words."""
    ends = [(m[0], m.end()) for m in WORD.finditer(sentence)]
    if len(ends) <= LONG_PIECE:
        return [sentence]
    cuts = [end for word, end in ends if zlib.crc32(word.encode("utf-8", "surrogatepass")) % PARTS == 0]
    cuts = [0, *cuts, len(sentence)]
    return [sentence[a:b] for a, b in zip(cuts, cuts[1:]) if a < b]


def parts(sentence: str) -> list[str]:
    """A sentence, cut behind words that their hash selects if it is long."""
    if sentence.count(" ") < LONG_PIECE:
        return [sentence]
    words = sentence.split(" ")
    hashes = map(zlib.crc32, sentence.encode("utf-8", "surrogatepass").split(b" "))
    cuts = [0, *(i for i, value in enumerate(hashes, 1) if value % PARTS == 0)]
    if cuts[-1] == len(words):
        cuts.pop()
    return [*(" ".join(words[a:b]) + " " for a, b in zip(cuts, cuts[1:])), " ".join(words[cuts[-1]:])]


def fingerprints(texts: list[str | None], min_words: int = MIN_WORDS) -> tuple[np.ndarray, list[np.ndarray]]:
    """For each fingerprint the number of its text; and hash, start, end, before, behind and words.

    ``start`` and ``end`` count the pieces that aren't blank.  ``before`` and
    ``behind`` are ``neighbours`` of the stretch.  ``words`` holds 8 bits each for
    the words of the stretch, of the piece before and of the piece behind it; for
    stretches of whole lines it is 0.
    """
    hashes, words, first_piece, lines = [], [], [0], [0]
    for text in texts:
        text = text or ""
        found, unspaced = [], has_unspaced(text)
        for line in text.split("\n"):
            found += filter(None, map(str.strip, pieces(line, unspaced)))
            if len(hashes) + len(found) > lines[-1]:
                lines.append(len(hashes) + len(found))
        hashes += map(xxhash.xxh64_intdigest, found if text.isascii() else (piece.encode("utf-8", "surrogatepass") for piece in found))
        words += map(count_words, found) if unspaced else map(len, map(str.split, found))
        first_piece.append(len(hashes))
    n = len(hashes)
    total = np.append(0, np.cumsum(np.array(words, np.int64)))
    text_of = np.repeat(np.arange(len(texts)), np.diff(first_piece))
    own_start, own_end = np.array(first_piece)[text_of], np.array(first_piece)[text_of + 1]
    keys = np.maximum(np.array(hashes, np.uint64), np.uint64(1))  # 0 stands for no neighbour
    sums = np.append(np.uint64(0), np.cumsum(keys * powers(FACTOR, n)))
    unshift = powers(pow(FACTOR, -1, 1 << 64), n)

    def key(start: np.ndarray, end: np.ndarray, salt: int) -> np.ndarray:
        value = (sums[end] - sums[start]) * unshift[start] + np.uint64(salt)
        value = (value ^ value >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        return value ^ value >> np.uint64(32)

    lines = np.array(lines)
    start, end = line_stretches(lines, total, own_start, own_end, min_words)
    none = np.zeros(len(start), np.uint64)
    runs = [key(start, end, 0), start, end, none, none, none.astype(np.int64)]

    start = np.arange(n)
    end = np.searchsorted(total, total[:-1] + min_words)
    start = start[end <= own_end]
    end = end[start]
    value = key(start, end, 1)
    chosen = window_minima(value, text_of[start])
    start, end, value = start[chosen], end[chosen], value[chosen]
    counts = np.minimum(np.append(np.diff(total), 0), 255)
    before = neighbours(keys, start, -1, start - own_start[start])
    behind = neighbours(keys, end - 1, 1, own_end[start] - end)
    words = np.minimum(total[end] - total[start], 255) | np.where(before > 0, counts[start - 1], 0) << 8 | np.where(behind > 0, counts[end], 0) << 16
    around = [before, behind, words]
    columns = [np.concatenate(c) for c in zip(runs, [value, start, end, *around])]
    at = text_of[columns[1]] if n else np.empty(0, np.int64)
    columns[1:3] = (c - own_start[columns[1]] for c in columns[1:3]) if n else columns[1:3]
    return at, columns


def window_minima(values: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """Positions whose value is the least of some ``WINDOW`` neighbours, or of a text with fewer."""
    firsts = np.flatnonzero(np.diff(text_of, prepend=-1))
    lengths = np.diff(firsts, append=len(values))
    size = np.repeat(np.minimum(lengths, WINDOW), lengths)
    last = np.repeat(firsts + lengths, lengths)
    at = np.flatnonzero(np.arange(len(values)) + size <= last)
    best = at.copy()
    for step in range(1, WINDOW):
        other = np.minimum(at + step, len(values) - 1)
        best = np.where((step < size[at]) & (values[other] < values[best]), other, best)
    return np.unique(best)


def neighbours(keys: np.ndarray, at: np.ndarray, step: int, room: np.ndarray) -> np.ndarray:
    """Hash of the next piece from ``at`` in the direction of ``step`` in the upper half, of the next two in the lower; 0 for none."""
    one = keys[np.clip(at + step, 0, len(keys) - 1)]
    two = one * np.uint64(FACTOR) + keys[np.clip(at + 2 * step, 0, len(keys) - 1)]
    half = np.uint64(32)
    return np.where(room > 0, (one >> half | np.uint64(1)) << half, 0) | np.where(room > 1, two >> half | np.uint64(1), 0)


def powers(factor: int, n: int) -> np.ndarray:
    """``factor`` to the power of 0 to n - 1, modulo 2^64."""
    steps = np.full(n, factor, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps)


def line_stretches(lines, total, own_start, own_end, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The shortest stretches of whole lines with ``least`` words from each line on, and up to each line where none of them ends.

    ``lines`` holds the number of each line's first piece, and of the piece behind the last.
    """
    at, count = total[lines], len(lines) - 1
    ends = np.searchsorted(at, at[:-1] + least)
    starts = np.searchsorted(at, at[1:] - least, "right") - 1
    starts[ends[ends <= count] - 1] = -1
    a = lines[np.concatenate([np.flatnonzero(ends <= count), starts[starts >= 0]])]
    b = lines[np.concatenate([ends[ends <= count], np.flatnonzero(starts >= 0) + 1])]
    # Texts follow each other in the arrays; no stretch may reach over the end of its own.
    inside = b <= own_end[a] if len(a) else np.empty(0, bool)
    return a[inside], b[inside]


def cut(text: str, ranges: list[dict]) -> tuple[str, list[int]]:
    """``text`` without the pieces in ``ranges``, and the numbers of the lines of which nothing stays."""
    gone = {i for r in ranges for i in range(r["start"], r["end"])}
    kept, removed, at, behind, unspaced = [], [], 0, max(gone, default=-1) + 1, has_unspaced(text)
    for number, line in enumerate(text.split("\n")):
        if at >= behind:  # nothing is deleted from here on
            kept.append(line)
            continue
        left, lost = [], False
        for piece in pieces(line, unspaced):
            filled = bool(piece.strip())
            lost = filled and at in gone
            if not lost:
                left.append(piece)
            at += filled
        rest = "".join(left)
        if rest == line:
            kept.append(line)
        elif rest.strip():
            kept.append(rest.rstrip() if lost else rest)
        else:
            removed.append(number)
    return "\n".join(kept), removed


def matching(own: int, other: int) -> int:
    """How many neighbouring pieces agree."""
    return 0 if own >> 32 != other >> 32 or not own else 2 if own & 0xFFFFFFFF and own == other else 1


def repeated_range(start: int, end: int, before: int, behind: int, words: int, earlier: tuple[int, int]) -> tuple[int, int] | None:
    """The range to delete for a stretch that equals one between the pieces ``earlier``; none if it is too short."""
    left, right = matching(before, earlier[0]), matching(behind, earlier[1])
    if words and (words & 255) + (words >> 8 & 255) * (left > 0) + (words >> 16) * (right > 0) < PASSAGE_WORDS:
        return None
    return start - left, end + right


def select_fingerprints(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """Fingerprints of the texts (``_id, _sum, _text``) to look for elsewhere, and, as known, ranges that repeat an earlier row's text."""
    seen = {}
    for batch in in_slices(batches):
        at, columns = fingerprints(batch.column(2).to_pylist(), min_words)
        ids, sums = (batch.column(i).to_pylist() for i in (0, 1))
        places = [(i is not None, i, s) for i, s in zip(ids, sums)]
        key, start, end, before, behind, words = columns
        keys, known, kept = key.tolist(), np.zeros(len(key), bool), np.ones(len(key), bool)
        for i in range(len(keys)) if len(seen) < KNOWN else [i for i, k in enumerate(keys) if k in seen]:
            place, first = (places[at[i]], int(start[i])), seen.get(keys[i])
            around = int(before[i]), int(behind[i])
            if first is None or place <= first[0]:
                if first or len(seen) < KNOWN:
                    seen[keys[i]] = place, around
            elif found := repeated_range(*place[1:], int(end[i]), *around, int(words[i]), first[1]):
                # Spread by text: one frequent fingerprint must not gather its ranges.
                known[i], key[i], (start[i], end[i]) = True, hash(place[0]) % (1 << 64), found
            else:
                kept[i] = False
        if kept.any():
            rows = pa.array(at[kept])
            numbers = [pa.array(c[kept].astype(np.uint64).view(np.int64)).cast(kind) for c, kind in zip(
                columns, (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32()))]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(1).take(rows), *numbers, pa.array(known[kept])],
                                             ["_id", *(c.split(" ")[0] for c in COLUMNS.split(", "))])


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_words: int = MIN_WORDS) -> DataFrame:
    """``_id, _sum, ranges``: the ranges of pieces, blank ones not counted, that repeat earlier text.

    ``_sum`` is a hash of the text, so rows that share an id but not a text are
    documents of their own.  Rows equal in both count as one document.
    """
    found = docs.select(F.col(id_col).alias("_id"), F.hash(text_col).alias("_sum"), F.col(text_col).alias("_text")).mapInArrow(
        partial(select_fingerprints, min_words=min_words), f"_id {docs.schema[id_col].dataType.simpleString()}, {COLUMNS}")
    first = F.min(F.when(~F.col("known"), F.struct("_id", "_sum", "start", "before", "behind"))).over(Window.partitionBy("hash"))

    def agreeing(side: str) -> Column:
        own, other = F.col(side), F.col(f"first.{side}")
        return (F.when(F.shiftright(own, 32) != F.shiftright(other, 32), 0).when(own == 0, 0)
                .when((own.bitwiseAND(0xFFFFFFFF) != 0) & (own == other), 2).otherwise(1))

    words = lambda place: F.shiftright("words", 8 * place).bitwiseAND(255)
    enough = words(0) + F.when(F.col("left") > 0, words(1)).otherwise(0) + F.when(F.col("right") > 0, words(2)).otherwise(0) >= PASSAGE_WORDS
    later = (found.withColumn("first", first)
             .where("known or not struct(_id, _sum, start) <=> struct(first._id, first._sum, first.start)")
             .withColumns({side: F.when(F.col("known"), 0).otherwise(agreeing(of)) for side, of in (("left", "before"), ("right", "behind"))})
             .where(F.col("known") | (F.col("words") == 0) | enough))
    ranges = F.struct((F.col("start") - F.col("left")).alias("start"), (F.col("end") + F.col("right")).alias("end"))
    return later.groupBy("_id", "_sum").agg(F.collect_set(ranges).alias("ranges"))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with ``text_col`` freed of repeated text, and ``removed_lines``: the lines of which nothing stays.

    Every row stays, with an empty text if all of its lines repeat; null texts
    stay null.  A column that is already called removed_lines is replaced.
    """
    def remaining(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        slices = []
        for start in range(0, len(texts), 256):
            rows = zip(texts.slice(start, 256).to_pylist(), ranges.slice(start, 256).to_pylist())
            found = [cut(t, r) if t and r is not None else (t, []) for t, r in rows]
            slices.append(pa.StructArray.from_arrays(
                [pa.array([t for t, _ in found], pa.string()), pa.array([r for _, r in found], pa.list_(pa.int32()))],
                ["text", "removed"]))
        return pa.concat_arrays(slices)

    left = F.arrow_udf(remaining, "text string, removed array<int>")
    repeats = repeated_passages(docs, id_col, text_col, min_words)
    others = [c for c in docs.columns if c not in (text_col, "removed_lines")]
    joined = docs.join(repeats, docs[id_col].eqNullSafe(repeats["_id"]) & (F.hash(docs[text_col]) == repeats["_sum"]), "left")
    found = joined.select(*(docs[c].alias(f"_{i}") for i, c in enumerate(others)), left(docs[text_col], repeats["ranges"]).alias("_left"))
    columns = {c: F.col(f"_{i}") for i, c in enumerate(others)} | {text_col: F.col("_left.text")}
    return found.select(*(columns[c].alias(c) for c in docs.columns if c in columns), F.col("_left.removed").alias("removed_lines"))
