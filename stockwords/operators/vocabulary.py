"""What the words of headlines tell about stocks, days and each other."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwords.operators.counts import check_k
from stockwords.sources.storage import ensure_checkpoint_dir

STOCKS_PER_BLOCK = 1000
WORDS_AT_ONCE = 4096  # columns of a block that are a matrix at one time


def stock_keywords(counts: DataFrame) -> DataFrame:
    """``counts`` (word, stock, freq) with score = freq * ln(stocks / stocks that have the word).

    A word that every stock uses scores 0, however frequent it is.
    """
    ensure_checkpoint_dir(counts.sparkSession)
    counts = counts.select("stock", "word", "freq").checkpoint()  # read three times
    stocks = counts.agg(F.countDistinct("stock")).first()[0]
    spread = counts.groupBy("word").agg(F.count("*").alias("_stocks"))
    return counts.join(spread, "word").select(
        "stock", "word", "freq", (F.col("freq") * F.log(F.lit(stocks) / F.col("_stocks"))).alias("score"))


def related_stocks(keywords: DataFrame, t: float = 0.3, block: int = STOCKS_PER_BLOCK) -> DataFrame:
    """Pairs of stocks whose ``keywords`` (stock, word, score) have a cosine of at least ``t``.

    Words that all stocks use score 0 and take no part.  Stocks are dealt out to blocks
    of about ``block``, and each task multiplies two blocks as matrices.  So no row
    is made for each word that two stocks share, and only similar pairs leave a task.
    """
    ensure_checkpoint_dir(keywords.sparkSession)
    scored = keywords.where("score > 0")
    length = scored.groupBy("stock").agg(F.sqrt(F.sum(F.col("score") * F.col("score"))).alias("_length"))
    # A word of a single stock adds to its length only.
    shared = scored.groupBy("word").agg(F.count("*").alias("_n")).where("_n > 1").select("word", F.monotonically_increasing_id().alias("_id")).checkpoint()
    vectors = (scored.join(shared, "word").join(length, "stock").groupBy("stock")
               .agg(F.collect_list(F.struct("_id", (F.col("score") / F.col("_length")).alias("weight"))).alias("_v"))
               .select("stock", F.col("_v._id").alias("words"), F.col("_v.weight").alias("weights")).checkpoint())
    blocks = max(1, -(-vectors.count() // block))
    own = F.pmod(F.xxhash64("stock"), F.lit(blocks)).cast("int")
    # Block i meets block j once: in the pair whose smaller number comes first.
    met = F.transform(F.sequence(F.lit(0), F.lit(blocks - 1)), lambda i: F.struct(F.least(i, own).alias("first"), F.greatest(i, own).alias("second")))

    def pairs(stocks: pa.Table) -> pa.Table:
        return similar_pairs(stocks, t)

    return (vectors.select("stock", "words", "weights", own.alias("block"), F.inline(met)).groupBy("first", "second")
            .applyInArrow(pairs, "stock_a string, stock_b string, similarity double"))


def similar_pairs(stocks: pa.Table, t: float) -> pa.Table:
    """Pairs between the two blocks in ``stocks``, or within the only one, whose vectors have a product of at least ``t``."""
    first = pc.equal(stocks["block"], stocks["first"])
    a = stocks.filter(first)
    b = a if stocks["first"][0] == stocks["second"][0] else stocks.filter(pc.invert(first))
    found = np.zeros((len(a), len(b)))
    (row_a, word_a, weight_a), (row_b, word_b, weight_b) = map(entries, (a, b))
    common = np.intersect1d(word_a, word_b)
    for start in range(0, len(common), WORDS_AT_ONCE):
        words = common[start:start + WORDS_AT_ONCE]
        found += dense(row_a, word_a, weight_a, len(a), words) @ dense(row_b, word_b, weight_b, len(b), words).T
    i, j = np.nonzero(found >= t)
    if a is b:
        i, j = i[i < j], j[i < j]
    left, right = (np.array(side["stock"].to_pylist(), object)[at] for side, at in ((a, i), (b, j)))
    return pa.table({"stock_a": pa.array(np.minimum(left, right), pa.string()), "stock_b": pa.array(np.maximum(left, right), pa.string()),
                     "similarity": pa.array(found[i, j], pa.float64())})


def entries(stocks: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, word and weight of every entry of the vectors, ordered by word."""
    rows = np.repeat(np.arange(len(stocks)), pc.list_value_length(stocks["words"]).to_numpy())
    words, weights = (pc.list_flatten(stocks[c]).to_numpy() for c in ("words", "weights"))
    order = np.argsort(words, kind="stable")
    return rows[order], words[order], weights[order]


def dense(rows: np.ndarray, words: np.ndarray, weights: np.ndarray, n: int, wanted: np.ndarray) -> np.ndarray:
    """The columns of the ``wanted`` words, which are in order, as a matrix of ``n`` rows."""
    start, end = np.searchsorted(words, wanted[0]), np.searchsorted(words, wanted[-1], "right")
    at = np.minimum(np.searchsorted(wanted, words[start:end]), len(wanted) - 1)
    hit = wanted[at] == words[start:end]
    matrix = np.zeros((n, len(wanted)))
    matrix[rows[start:end][hit], at[hit]] = weights[start:end][hit]
    return matrix


def word_associations(titles: DataFrame, m: int = 10) -> DataFrame:
    """Pairs of words that at least ``m`` titles hold, and how much more often than chance (lift).

    ``titles`` has one row per record with its ``tokens``.
    """
    m = check_k(m, "m")
    ensure_checkpoint_dir(titles.sparkSession)
    # A word is also paired with itself, which counts its records, and a null word counts all records.
    words = F.concat(F.array(F.lit(None).cast("string")), F.array_sort(F.array_distinct("tokens")))
    both = (titles.select(words.alias("_words")).select("_words", F.posexplode_outer("_words").alias("_i", "word_a"))
            .select("word_a", F.explode_outer(F.when(F.col("word_a").isNull(), F.array(F.lit(None).cast("string")))
                                              .otherwise(F.slice("_words", F.col("_i") + 1, F.size("_words")))).alias("word_b"))
            .groupBy("word_a", "word_b").agg(F.count("*").alias("records")).checkpoint())
    total = both.where("word_a is null").agg(F.max("records")).first()[0]
    single = both.where("word_a = word_b")
    return (both.where((F.col("word_a") < F.col("word_b")) & (F.col("records") >= m))
            .join(single.select("word_a", F.col("records").alias("_a")), "word_a")
            .join(single.select("word_b", F.col("records").alias("_b")), "word_b")
            .select("word_a", "word_b", "records",
                    (F.col("records") * F.lit(total).cast("double") / (F.col("_a").cast("double") * F.col("_b"))).alias("lift")))


def word_bursts(daily: DataFrame, m: int = 10, r: float = 3, days: int = 28) -> DataFrame:
    """Days on which a word occurs ``m`` times or more and ``r`` times as often as expected.

    ``daily`` has day, word, freq.  ``expected`` is the word's share of all words
    of the ``days`` calendar days before, applied to the day's total.  Days
    without any word in that time before them give no rows.
    """
    m = check_k(m, "m")
    ensure_checkpoint_dir(daily.sparkSession)
    daily = daily.select("day", "word", "freq").checkpoint()  # read for words and for totals
    number = F.datediff("day", F.lit("1970-01-01").cast("date"))
    earlier = Window.partitionBy("word").orderBy(number).rangeBetween(-days, -1)
    totals = daily.groupBy("day").agg(F.sum("freq").alias("_total"))
    base = (totals.select(F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", days))).alias("day"), "_total")
            .groupBy("day").agg(F.sum("_total").alias("_base_total")))

    def exact(column: str):
        return F.col(column).cast("decimal(18,0)")

    found = (daily.withColumn("_base", F.coalesce(F.sum("freq").over(earlier), F.lit(0)))
             .where(F.col("freq") >= m).join(totals.join(base, "day"), "day"))
    return (found.where(exact("freq") * exact("_base_total") >= exact("_total") * exact("_base") * F.lit(r).cast("decimal(10,4)"))
            .select("day", "word", "freq", (F.col("_total") * F.col("_base").cast("double") / F.col("_base_total")).alias("expected")))
