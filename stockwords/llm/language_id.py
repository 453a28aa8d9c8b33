"""Language identification with n-gram filters that hold a bit for every language.

One Bloom filter per language, stored bit-sliced: position p holds a mask with
the bit of every language whose filter has p set.  Reading an n-gram's few
positions and taking the AND of their masks gives all languages that have the
n-gram at once; a mask has as many 64-bit words as the languages need.  A text's n-grams found per language are counted, the count
expected from false positives is taken off, and the largest remaining share
decides.

The filters are learned from labelled documents: an n-gram belongs to a language
if at least ``MIN_SHARE`` of the language's sampled documents have it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwords.llm.batches import in_slices, strings

UNKNOWN = "und"
N = 4
SLOTS = 1 << 20
PROBES = 3
DOCS_PER_LANGUAGE = 2000
MIN_SHARE = 0.01
BLOCK = 1 << 20


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-case code point of each letter of the basic plane, a space for all else."""
    lower = (c.lower() if c.isalpha() else " " for c in map(chr, range(1 << 16)))
    return np.array([ord(c) if len(c) == 1 else 32 for c in lower], np.uint32)


def grams(text: str) -> Iterator[np.ndarray]:
    """Hashes of the character n-grams of ``text``, in blocks.

    Words are in lower case and everything between them is one space.
    """
    for start in range(0, len(text), BLOCK):
        points = np.frombuffer(f" {text[start:start + BLOCK]} ".encode("utf-32-le"), np.uint32)
        points = np.where(points < 1 << 16, _letters()[points & 0xFFFF], points).astype(np.uint64)
        points = points[np.append(True, (points[1:] != 32) | (points[:-1] != 32))]
        points = np.pad(points, (N - 3, N - 3), constant_values=32)
        hashes = sum(points[i:len(points) - N + 1 + i] * np.uint64(0x9E3779B97F4A7C15 ** (i + 1) % (1 << 64)) for i in range(N))
        hashes = (hashes ^ hashes >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        yield hashes ^ hashes >> np.uint64(32)


def slots(hashes: np.ndarray) -> np.ndarray:
    """The filter positions of each hash, one column per probe."""
    step = hashes >> np.uint64(40) | np.uint64(1)
    return np.stack([(hashes + np.uint64(i) * step) % np.uint64(SLOTS) for i in range(PROBES)], axis=1).astype(np.int64)


@dataclass
class LanguageFilters:
    """``masks[i // b, p]`` has bit i % b set if the filter of ``languages[i]`` has position p set; b is the width of a mask word."""

    languages: list[str]
    masks: np.ndarray

    def counts(self, masks: np.ndarray) -> np.ndarray:
        """Per language, how many of the masks have its bit."""
        width = masks.dtype.itemsize * 8
        return np.array([np.count_nonzero(masks[i // width] & masks.dtype.type(1 << i % width)) for i in range(len(self.languages))])

    def shares(self, text: str) -> np.ndarray:
        """Per language, the share of n-grams it has, corrected for false positives."""
        found, total = np.zeros(len(self.languages)), 0
        for hashes in grams(text):
            at = slots(hashes)
            found += self.counts(np.bitwise_and.reduce([self.masks[:, at[:, i]] for i in range(PROBES)]))
            total += len(hashes)
        chance = self.false_positives()
        return np.clip((found / total - chance) / (1 - chance), 0, 1)

    def false_positives(self) -> np.ndarray:
        if not hasattr(self, "_chance"):
            self._chance = np.minimum((self.counts(self.masks) / SLOTS) ** PROBES, 0.999)
        return self._chance

    def predict(self, text: Column | str) -> Column:
        """struct<lang, score>: the language of most corrected n-grams and its share, 0 to 1.

        Text that is null or has no letter is ``und`` with score 0.  Equal
        shares go to the language that comes first in the alphabet.
        """
        def one(text: str | None) -> tuple[str, float]:
            if not text or not self.languages or not any(map(str.isalpha, text)):
                return UNKNOWN, 0.0
            shares = self.shares(text)
            return self.languages[int(shares.argmax())], float(shares.max())

        def language(texts: pa.Array) -> pa.Array:
            found = [one(t) for t in strings(texts)]
            return pa.StructArray.from_arrays([pa.array([lang for lang, _ in found], pa.string()),
                                               pa.array([score for _, score in found], pa.float64())], ["lang", "score"])

        return F.arrow_udf(language, "lang string, score double")(text)


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
        docs_per_language: int = DOCS_PER_LANGUAGE) -> LanguageFilters:
    """Learn filters from about ``docs_per_language`` documents per language.

    The hash of text and language alone decides whether a row is in the sample,
    so sampling moves no data and no other column has a say.  Copies of a text
    count once.  Rows without a language are left out.  Counting and filter positions
    are distributed; the driver receives one mask word for each position that is
    set, at most ``SLOTS`` for every 64 languages.
    """
    known = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"),
                            F.pmod(F.xxhash64(text_col, lang_col), F.lit(1 << 30)).alias("draw")).where("lang is not null")
    counts = known.groupBy("lang").count().collect()
    languages = sorted(row["lang"] for row in counts)
    numbers = {lang: i for i, lang in enumerate(languages)}
    shares = F.create_map(*(F.lit(x) for row in counts for x in (row["lang"], docs_per_language / row["count"])))
    sample = (known.where(F.col("draw") < F.try_element_at(shares, "lang") * (1 << 30)) if counts else known).select("lang", "text").distinct()

    def distinct_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                found = np.unique(np.concatenate([np.empty(0, np.uint64), *grams(text or "")]))
                bit = np.full(len(found), numbers[lang], np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(bit), pa.array(found.view(np.int64))], ["language", "gram"])

    def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = slots(batch.column("gram").to_numpy().view(np.uint64)).ravel()
            word, bit = np.divmod(np.repeat(batch.column("language").to_numpy().astype(np.int64), PROBES), 64)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(word), pa.array(np.left_shift(1, bit))], ["slot", "word", "mask"])

    sampled = {row["lang"]: min(row["count"], docs_per_language) for row in counts}
    least = F.lit([MIN_SHARE * sampled[lang] for lang in languages] or [0.0])
    kept = (sample.mapInArrow(distinct_grams, "language int, gram long")
            .groupBy("language", "gram").count().where(F.col("count") >= F.get(least, F.col("language"))))
    rows = kept.mapInArrow(positions, "slot long, word long, mask long").groupBy("slot", "word").agg(F.expr("bit_or(mask)").alias("mask")).toArrow()
    masks = np.zeros((max(1, -(-len(languages) // 64)), SLOTS), np.int64)
    masks[rows.column("word").to_numpy(), rows.column("slot").to_numpy()] = rows.column("mask").to_numpy()
    width = next((w for w in (8, 16, 32) if len(languages) <= w), 64)
    return LanguageFilters(languages, masks.view(np.uint64).astype(f"u{width // 8}"))
