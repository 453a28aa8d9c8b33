"""Sessions, alarms, withdrawn files and recovered stocks against plain-Python versions."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from stockwords import jobs
from stockwords.operators.activity import ARRIVALS_SCHEMA, alarms, follow_arrivals, merge_sessions
from stockwords.operators.counts import merge_counts
from stockwords.operators.records import news_fields
from stockwords.plans.inverted_index import add_to_index, inverted_index, withdraw_files
from stockwords.sources.increments import put
from tests.conftest import data_dir

START = datetime(2017, 9, 1, 12)
SESSIONS = "stock string, session_start timestamp, session_end timestamp, records bigint"


def plain_sessions(times, gap):
    found = []
    for stock, at in sorted(times):
        if found and found[-1][0] == stock and at - found[-1][2] <= gap:
            found[-1] = (stock, found[-1][1], at, found[-1][3] + 1)
        else:
            found.append((stock, at, at, 1))
    return found


def plain_alarms(arrivals, silence, surge):
    """``arrivals`` lists (stock or None, at); None stands for a line that is no record."""
    times, last = defaultdict(Counter), max((at for _, at in arrivals), default=None)
    for stock, at in arrivals:
        if stock is not None:
            times[stock][at] += 1
    found = set()
    for stock, counts in times.items():
        before = 0
        for at in sorted(counts):
            recent = sum(n for t, n in counts.items() if at - timedelta(days=1) < t <= at)
            if recent >= surge > before:
                found.add((stock, "surge", at))
            before = recent
            if last > at + silence and not any(at < t <= at + silence for t in counts):
                found.add((stock, "silence", at + silence))
    return found


def test_sessions_join_at_the_exact_gap_and_in_any_order(spark):
    rng = random.Random(5)
    times = [(rng.choice("aaab"), START + timedelta(minutes=10 * rng.randrange(900))) for _ in range(400)]
    rows = [(stock, at, at, 1) for stock, at in times]
    parts = [merge_sessions(spark.createDataFrame(rows[i::3], SESSIONS)) for i in range(3)]
    merged = merge_sessions(parts[0].union(parts[1]).union(parts[2]))
    assert sorted(map(tuple, merged.collect())) == plain_sessions(times, timedelta(minutes=30))
    assert merge_sessions(spark.createDataFrame([], SESSIONS)).count() == 0


def test_alarms_are_raised_once_over_many_batches(spark):
    rng = random.Random(8)
    arrivals = sorted((START + timedelta(hours=6 * rng.randrange(80)), rng.choice("aaaab")) for _ in range(120))
    arrivals += [(START + timedelta(days=27), "c")]
    known, raised = spark.createDataFrame([], ARRIVALS_SCHEMA), []
    for i in range(0, len(arrivals), 31):  # cuts between equal times as well
        batch = arrivals[i:i + 31]
        rows = spark.createDataFrame([(s, at) for at, s in batch], "stock string, at timestamp").groupBy("stock", "at").agg(F.count("*").alias("records"))
        judged = follow_arrivals(known, rows, batch[-1][0], silence_days=2, surge=4)
        raised += map(tuple, alarms(judged, 2).collect())
        known = spark.createDataFrame(judged.where("needed").collect(), ARRIVALS_SCHEMA)
    want = plain_alarms([(s, at) for at, s in arrivals], timedelta(days=2), 4)
    assert {kind for _, kind, _ in want} == {"surge", "silence"}
    assert len(raised) == len(set(raised)) and set(raised) == want


def news_line(stock, at, title="公告"):
    return f"{stock}  {at:%Y-%m-%d}  {at:%H:%M}  {title}  http://n.example/{title}"


# Keyed tables ---------------------------------------------------------------------

def counts(spark, rows):
    return spark.createDataFrame(rows, "word string, freq bigint")


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_withdrawn_files_leave_the_index_as_if_never_read(spark, tmp_path, scale):
    folder, table = data_dir(scale), str(tmp_path)
    news, words, stops = jobs._news(spark, folder), jobs._lexicon(spark, folder), jobs._stops(spark, folder)
    add_to_index({"all": inverted_index(news, words, stops, ordered=False)}, table)
    names = [r.file for r in news.select("file").distinct().orderBy("file").collect()]
    first, second = names[::3], names[::2]
    for withdrawn in (first, first, second, ["unknown"]):
        files = spark.createDataFrame([(name,) for name in withdrawn], "file string")
        left = withdraw_files(news, files, table, words, stops)
    kept = news.where(~F.col("file").isin(first + second))
    want = inverted_index(kept, words, stops, ordered=False).select("word", "stock", "freq", "urls")
    as_rows = lambda df: sorted((r.word, r.stock, r.freq, tuple(r.urls)) for r in df.collect())
    assert as_rows(left) == as_rows(want)


# Recovered stocks -----------------------------------------------------------------

@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_recovered_stocks_equal_a_plain_search(spark, scale):
    folder = data_dir(scale)
    code = lambda stock: stock.replace(" ", "").replace(",", "").lower()
    known = {code(r.stock) for r in jobs._records(spark, folder).select("stock").distinct().collect()} - {""}
    names = {r.stock: r["name"] for r in jobs.stock_list(spark, folder).collect() if r["name"] and r.stock in known}
    set_aside = jobs.ingested_quarantine(spark, folder).where("reason = 'stock'").select("file", "offset", news_fields("value").alias("f")).collect()
    want = {}
    for r in set_aside:
        name = r.f[1].strip(" ") if len(r.f) == 6 else None
        named = {stock for stock, n in names.items() if n == name or n in r.f[-2]}
        want[r.file, r.offset] = code(r.f[0]) if code(r.f[0]) in known else named.pop() if len(named) == 1 else None
    got = jobs.recovered_stocks(spark, folder).collect()
    assert len(got) == len(want) > 0
    assert {(r.file, r.offset): r.stock for r in got} == want
