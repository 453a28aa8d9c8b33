"""Companies in the news: who is named where, whose names are easily confused, and who leads."""

from __future__ import annotations

from collections import Counter
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwords.functions.text import split_trimmed
from stockwords.operators.records import cleaned_line, dedup_news_lines, valid_stock
from stockwords.operators.reports import named_lines, stock_code
from stockwords.sources.storage import ensure_checkpoint_dir, scratch_path


@lru_cache(maxsize=4)
def automaton(phrases: tuple[str, ...]):
    """An Aho-Corasick automaton, built once per Python worker."""
    import ahocorasick

    found = ahocorasick.Automaton()
    for phrase in phrases:
        found.add_word(phrase, phrase)
    found.make_automaton()
    return found


def phrases_in(text: Column | str, phrases) -> Column:
    """array<struct<phrase, n>>: every phrase that a text holds, with the number of its places.

    One pass over the text finds all phrases, however many there are, overlapping and
    nested ones included.  Empty phrases are never found.
    """
    phrases = tuple(sorted({phrase for phrase in phrases if phrase}))

    def find(texts: pa.Array) -> pa.Array:
        search = automaton(phrases) if phrases else None
        found = [Counter(phrase for _, phrase in search.iter(text)) if text and search else {} for text in texts.to_pylist()]
        return pa.array([[{"phrase": p, "n": n} for p, n in counts.items()] for counts in found],
                        pa.list_(pa.struct([("phrase", pa.string()), ("n", pa.int64())])))

    return F.arrow_udf(find, "array<struct<phrase: string, n: bigint>>")(text)


def company_mentions(records: DataFrame, directory: DataFrame) -> DataFrame:
    """Companies named in headlines: file, offset, stock, company, name, mentions.

    ``directory`` has stock and name.  It is a reference list, which every task needs whole.
    """
    named = directory.where("name is not null").select(F.col("stock").alias("company"), "name")
    names = [row["name"] for row in named.select("name").distinct().collect()]
    found = (records.select("file", "offset", "stock", phrases_in("title", names).alias("_found"))
             .select("file", "offset", "stock", F.explode_outer("_found").alias("_f")).where("_f is not null"))
    return found.select("file", "offset", "stock", F.col("_f.phrase").alias("name"), F.col("_f.n").alias("mentions")).join(named, "name").select(
        "file", "offset", "stock", "company", "name", "mentions")


def recover_stocks(news: DataFrame, directory: DataFrame, records: DataFrame) -> DataFrame:
    """Headlines with an unusable stock, and the stock they belong to: file, offset, stock, title, url.

    The line's own stock counts if, cleaned into a code, it is one that ``records`` use.
    Otherwise it is the one such stock whose company name is the line's name field or stands in
    its title; null if there is none or more than one.  ``directory`` has stock and name.
    """
    f = F.col("_fields")
    line = F.struct(F.get(f, F.lit(0)).alias("_own"), F.element_at(f, -2).alias("title"), F.element_at(f, -1).alias("url"),
                    F.when(F.size(f) == 6, F.trim(F.get(f, F.lit(1)))).alias("_name"))
    unusable = F.when(F.size(f).isin(5, 6) & ~valid_stock(F.get(f, F.lit(0))), F.array(line))
    lines = (dedup_news_lines(news).select("file", "offset", cleaned_line("value").alias("_line"))
             .select("file", "offset", split_trimmed("_line").alias("_fields"))
             .select("file", "offset", F.inline(unusable)).withColumn("_code", stock_code("_own")))
    path = scratch_path(news.sparkSession, "unusable_stocks")  # few lines, which are read twice below
    lines.write.parquet(path)
    lines = news.sparkSession.read.parquet(path)
    codes = records.select(stock_code("stock").alias("_code")).where("_code <> ''").distinct()
    named = directory.where("name is not null").select(F.col("stock").alias("_code"), "name").join(codes, "_code")
    # Stocks that share a name leave it open which one is meant.
    named = named.groupBy("name").agg(F.min("_code").alias("_least"), F.max("_code").alias("_most"))
    names = [row["name"] for row in named.select("name").collect()]
    mentioned = F.transform(phrases_in("title", names), lambda found: found["phrase"])
    meant = (lines.select("file", "offset", F.explode(F.array_append(mentioned, F.col("_name"))).alias("name"))
             .join(named, "name").groupBy("file", "offset").agg(F.min("_least").alias("_least"), F.max("_most").alias("_most")))
    return (lines.join(codes.withColumn("_known", F.col("_code")), "_code", "left").join(meant, ["file", "offset"], "left")
            .select("file", "offset", F.coalesce("_known", F.when(F.col("_least") == F.col("_most"), F.col("_least"))).alias("stock"), "title", "url"))


def similar_company_names(news: DataFrame, d: int = 1) -> DataFrame:
    """Pairs of company names at most ``d`` edits apart: name_a, name_b, distance, records_a, records_b.

    Names within d edits become equal when each loses at most d characters.  So every
    name is stored under all its forms with up to d characters deleted, and only names
    that share a form are compared.
    """
    names = named_lines(news).where("name is not null").groupBy("name").agg(F.count("*").alias("records"))
    forms = names.select("name", "records", F.array("name").alias("_forms"))
    for _ in range(d):
        shorter = F.flatten(F.transform("_forms", lambda form: F.transform(
            F.sequence(F.lit(1), F.greatest(F.char_length(form), F.lit(1))),
            lambda i: F.concat(F.substring(form, F.lit(1), i - 1), F.substring(form, i + 1, F.char_length(form))))))
        forms = forms.withColumn("_forms", F.array_distinct(F.concat("_forms", shorter)))
    forms = forms.select("name", "records", F.explode("_forms").alias("form"))
    a, b = (forms.select("form", F.col("name").alias(f"name_{x}"), F.col("records").alias(f"records_{x}")) for x in "ab")
    return (a.join(b, "form").where("name_a < name_b").drop("form").distinct()
            .withColumn("distance", F.levenshtein("name_a", "name_b")).where(F.col("distance") <= d)
            .select("name_a", "name_b", "distance", "records_a", "records_b"))


def leading_stocks(mentions: DataFrame, directory: DataFrame, damping: float = 0.85, tolerance: float = 1e-5, steps: int = 8) -> DataFrame:
    """PageRank of stocks over who names whom: stock, score, best first; scores add up to 1.

    A stock passes its score on to the others that its headlines name, by their
    number.  Stocks that name no other pass theirs on to all alike, which scales all
    scores by one factor; so it is left out here and made up for at the end.  Stops
    when ``steps`` iterations, which run as one job, move no score by more than
    ``tolerance`` of itself.
    """
    ensure_checkpoint_dir(mentions.sparkSession)
    links = (mentions.select(stock_code("stock").alias("stock"), F.col("company").alias("to")).where("stock <> '' and stock <> to")
             .groupBy("stock", "to").agg(F.count("*").alias("w")))
    links = links.groupBy("stock").agg(F.collect_list(F.struct("to", "w")).alias("_links"), F.sum("w").alias("_all")).select(
        "stock", F.transform("_links", lambda x: F.struct(x["to"].alias("to"), (damping * x["w"] / F.col("_all")).alias("share"))).alias("links"))
    scores = directory.select("stock").join(links, "stock", "left").select(
        "stock", F.lit(1.0).alias("score"), F.coalesce("links", F.array().cast(links.schema["links"].dataType)).alias("links")).checkpoint()
    while True:
        after = scores
        for _ in range(steps):
            # A stock's own row carries its links on to the next iteration.
            own = F.struct(F.col("stock").alias("stock"), F.lit(1.0).alias("score"), F.col("links").alias("links"))
            passed = F.transform("links", lambda x: F.struct(x["to"].alias("stock"), (F.col("score") * x["share"]).alias("score"),
                                                             F.lit(None).cast(links.schema["links"].dataType).alias("links")))
            after = (after.select(F.inline(F.concat(F.array(own), passed)))
                     .groupBy("stock").agg(F.sum("score").alias("score"), F.first("links", ignorenulls=True).alias("links")))
        after = after.checkpoint()
        moved = (after.join(scores.select("stock", F.col("score").alias("_before")), "stock")
                 .agg(F.max(F.col("score") / F.col("_before") - 1), F.sum("score")).first())
        scores = after
        if (moved[0] or 0) <= tolerance:
            return scores.select("stock", (F.col("score") / F.lit(moved[1] or 1.0)).alias("score")).orderBy(F.desc("score"))

