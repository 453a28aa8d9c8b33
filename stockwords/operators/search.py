"""Full-text search of headlines, ranked by relevance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwords.sources.storage import ensure_checkpoint_dir

SATURATION = 1.2  # how soon repeats of a word in a title stop to count
LENGTH_WEIGHT = 0.75  # how much a long title weakens its words


def search_headlines(titles: DataFrame, words: list[str]) -> DataFrame:
    """Records whose title holds any of ``words``, with their Okapi BM25 ``score``, best first.

    ``titles`` has one row per record with its ``tokens``; its other columns are returned.
    """
    columns = [c for c in titles.columns if c != "tokens"]
    words = sorted(set(words))
    if not words:
        return titles.select(*columns, F.lit(0.0).alias("score")).where("false")
    ensure_checkpoint_dir(titles.sparkSession)

    def occurrences(word: str) -> Column:
        return F.size(F.filter("tokens", lambda token: token == word))

    hits = F.array(*map(occurrences, words))
    found = titles.select(*columns, F.size("tokens").alias("_length"), hits.alias("_hits")).checkpoint()
    total, mean, *having = found.agg(F.count("*"), F.avg("_length"), *(F.count_if(F.col("_hits")[i] > 0) for i in range(len(words)))).first()
    damping = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("_length") / F.lit(mean or 1.0))
    score = F.lit(0.0)
    for i, n in enumerate(having):
        f = F.col("_hits")[i]
        score += F.log(F.lit(1 + (total - n + 0.5) / (n + 0.5))) * f * (SATURATION + 1) / (f + damping)
    return found.where(F.exists("_hits", lambda f: f > 0)).select(*columns, score.alias("score")).orderBy(F.desc("score"))
