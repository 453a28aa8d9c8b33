"""Bounded-memory estimates: heavy hitters, distinct words per stock, count quantiles."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from stockwords.sources.storage import ensure_checkpoint_dir

_SUMMARY = StructType([StructField("word", StringType()), StructField("count", LongType())])


def misra_gries_partitions(words: DataFrame, capacity: int) -> DataFrame:
    """Per-partition Misra-Gries summaries of a ``word`` column, at most ``capacity`` counters each.

    Each Arrow batch is counted exactly and merged into the running summary;
    whenever the summary exceeds ``capacity`` counters, the (capacity+1)-th
    largest count is subtracted from all and non-positive counters are
    dropped.  A counter then under-counts its word by at most
    (partition tokens) / (capacity + 1).  The partition's token total is
    emitted under a null word.
    """
    def summarize(batches):
        summary = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            col = batch["word"]
            total += len(col)
            summary = summary.add(col.value_counts(), fill_value=0).astype("int64")
            if len(summary) > capacity:
                cut = summary.nlargest(capacity + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        out = pd.DataFrame({"word": summary.index.astype(object), "count": summary.values.astype("int64")})
        yield pd.concat([out, pd.DataFrame({"word": [None], "count": [total]})], ignore_index=True)

    return words.select("word").mapInPandas(summarize, _SUMMARY)


def approx_top_words(words: DataFrame, theta: float = 0.002, epsilon: float = 0.0005) -> DataFrame:
    """Words with at least theta * N occurrences, each count within epsilon * N.

    Summing the per-partition summaries keeps every estimate in
    [f - epsilon * N, f] because each partition's error is at most its own
    tokens / (capacity + 1) with capacity = ceil(1 / epsilon).  A word is
    reported when its estimate reaches (theta - epsilon) * N, so every word of
    f >= theta * N is reported and none of f < (theta - epsilon) * N.
    Memory per task is bounded by the capacity, whatever the vocabulary.
    """
    if not 0 < epsilon < theta <= 1:
        raise ValueError("need 0 < epsilon < theta <= 1")
    capacity = math.ceil(1 / epsilon)
    ensure_checkpoint_dir(words.sparkSession)
    # The merged summaries are small (at most capacity rows per partition);
    # checkpointing them lets the total and the report share one evaluation.
    merged = (misra_gries_partitions(words, capacity)
              .groupBy("word").agg(F.sum("count").alias("freq"))).checkpoint()
    total = merged.where(F.col("word").isNull()).select("freq").first()
    n = total[0] if total and total[0] is not None else 0
    return (merged.where(F.col("word").isNotNull() & (F.col("freq") >= (theta - epsilon) * n))
            .select("word", F.col("freq").cast("bigint")))


def approx_distinct_per_group(df: DataFrame, group: str, value: str, precision: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct ``value`` per ``group`` from 2^``precision`` registers.

    Small groups are counted almost exactly; large ones within about 1%.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(value, precision))
    return df.groupBy(group).agg(estimate.cast("double").alias("distinct_" + value + "s"))


def approx_quantiles(df: DataFrame, value: str, probabilities=(0.5, 0.9, 0.99, 0.999),
                     accuracy: int = 10000) -> DataFrame:
    """One (p, value) row per probability from a Greenwald-Khanna style summary.

    Rank error is at most (1 / accuracy) of the row count.
    """
    probs = [float(p) for p in probabilities]
    q = df.agg(F.percentile_approx(value, probs, accuracy).alias("_q"))
    return q.select(F.posexplode("_q").alias("_i", value)).select(
        F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("_i") + 1).alias("p"),
        F.col(value).cast("bigint").alias(value))
