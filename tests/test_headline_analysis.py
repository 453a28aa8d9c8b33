"""Headline analysis jobs against plain-Python versions over small tables."""

import datetime
import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from stockwords import jobs
from stockwords.functions.text import strip_noise
from stockwords.operators.vocabulary import related_stocks, word_bursts
from tests.conftest import data_dir

SCALES = ["odd", "sf0.001"]


def close(found, expected):
    assert found.keys() == expected.keys()
    assert all(math.isclose(found[k], expected[k], rel_tol=1e-9, abs_tol=1e-12) for k in expected)


@pytest.fixture(scope="module", params=SCALES)
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def titles(spark, folder):
    return jobs._titles(spark, folder).collect()


def test_keywords_and_similar_stocks(spark, folder):
    counts = {(r.stock, r.word): r.freq for r in jobs.word_stock_counts(spark, folder).collect()}
    using = Counter(word for _, word in counts)
    stocks = {stock for stock, _ in counts}
    scores = {key: n * math.log(len(stocks) / using[key[1]]) for key, n in counts.items()}
    rows = jobs.keywords_of_stocks(spark, folder).collect()
    close({(r.stock, r.word): r.score for r in rows}, scores)
    assert all(r.freq == counts[r.stock, r.word] for r in rows)
    vectors = defaultdict(dict)
    for (stock, word), score in scores.items():
        vectors[stock][word] = score
    length = {s: math.sqrt(sum(x * x for x in v.values())) for s, v in vectors.items()}
    by_word, products = defaultdict(list), Counter()
    for stock in sorted(vectors):
        if length[stock]:
            for word, score in vectors[stock].items():
                for other, weight in by_word[word]:
                    products[other, stock] += weight * score / length[stock]
                by_word[word].append((stock, score / length[stock]))
    found = {(r.stock_a, r.stock_b): r.similarity for r in jobs.similar_stocks(spark, folder).collect()}
    assert {p for p, s in products.items() if s > 0.3 + 1e-6} <= found.keys() <= {p for p, s in products.items() if s > 0.3 - 1e-6}
    close(found, {pair: products[pair] for pair in found})


def test_similar_stocks_meet_across_blocks_of_any_number(spark):
    vectors = {f"s{i}": {f"w{w}": float(1 + (i * w) % 4) for w in range(12) if (i + w) % 3} | {f"own{i}": 2.0} for i in range(11)}
    keywords = spark.createDataFrame([(s, w, x) for s, v in vectors.items() for w, x in v.items()] + [("none", "w1", 0.0)], "stock string, word string, score double")
    length = {s: math.sqrt(sum(x * x for x in v.values())) for s, v in vectors.items()}
    expected = {(a, b): sum(x * vectors[b].get(w, 0) for w, x in vectors[a].items()) / length[a] / length[b] for a, b in combinations(sorted(vectors), 2)}
    for block in (1, 4, 1000):
        rows = related_stocks(keywords, 0.6, block).collect()
        assert len(rows) == len({r[:2] for r in rows})
        close({(r.stock_a, r.stock_b): r.similarity for r in rows}, {pair: x for pair, x in expected.items() if x >= 0.6})
    assert related_stocks(keywords.where("false")).count() == 0


def test_associated_words(spark, folder, titles):
    sets = [set(r.tokens) for r in titles]
    single = Counter(word for words in sets for word in words)
    both = Counter(pair for words in sets for pair in combinations(sorted(words), 2))
    expected = {pair: n * len(sets) / (single[pair[0]] * single[pair[1]]) for pair, n in both.items() if n >= 3}
    rows = jobs.associated_words(spark, folder, 3).collect()
    close({(r.word_a, r.word_b): r.lift for r in rows}, expected)
    assert all(r.records == both[r.word_a, r.word_b] for r in rows)


def test_bursts(spark):
    day = datetime.date(2017, 9, 30)
    rows = [(0, "a", 30), (0, "b", 10), (0, "new", 12), (0, "rare", 9), (1, "a", 60), (3, "b", 5), (28, "a", 35), (29, "b", 1000), (60, "x", 50)]
    daily = spark.createDataFrame([(day - datetime.timedelta(n), word, freq) for n, word, freq in rows], "day date, word string, freq long")
    found = {(r.day, r.word): r.expected for r in word_bursts(daily).collect()}
    # On the last day 61 words meet a base of 95 a and 5 b, the day before 60 words one of 35 a and 1005 b.
    assert found == {(day, "b"): pytest.approx(61 * 5 / 100), (day, "new"): 0.0, (day - datetime.timedelta(1), "a"): pytest.approx(60 * 35 / 1040),
                     (day - datetime.timedelta(28), "a"): 0.0}


def test_bursts_over_the_tables(spark, folder):
    daily = {(r.day, r.word): r.freq for r in jobs.word_counts_per_day(spark, folder).collect()}
    totals = Counter()
    for (day, _), n in daily.items():
        totals[day] += n
    expected = {}
    for (day, word), n in daily.items():
        before = [day - datetime.timedelta(i) for i in range(1, 29)]
        base, words = sum(daily.get((d, word), 0) for d in before), sum(totals[d] for d in before)
        if words and n >= 4 and n * words >= 2 * totals[day] * base:
            expected[day, word] = totals[day] * base / words
    close({(r.day, r.word): r.expected for r in jobs.bursts_of_words(spark, folder, 4, 2).collect()}, expected)


def brute_stories(records):
    """First record and size of the story of each (stock, words, place)."""
    group = {i: i for i in range(len(records))}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    stocks = defaultdict(list)
    for i, (stock, words, _) in enumerate(records):
        stocks[stock].append(i)
    for members in stocks.values():
        for i, j in combinations(members, 2):
            a, b = records[i][1], records[j][1]
            if a and b and 5 * len(a & b) >= 3 * len(a | b):
                group[root(i)] = root(j)
    stories = defaultdict(list)
    for i in range(len(records)):
        stories[root(i)].append(records[i][2])
    return {place: (min(places)[1:], len(places)) for places in stories.values() for place in places}


def test_search(spark, folder, titles):
    query = "公告业绩公告"
    words = {"公告", "业绩"}
    mean = sum(len(r.tokens) for r in titles) / len(titles)
    having = {w: sum(w in r.tokens for r in titles) for w in words}
    expected = {}
    for r in titles:
        if words & set(r.tokens):
            expected[r.file, r.offset] = sum(
                math.log(1 + (len(titles) - having[w] + 0.5) / (having[w] + 0.5)) * r.tokens.count(w) * 2.2
                / (r.tokens.count(w) + 1.2 * (0.25 + 0.75 * len(r.tokens) / mean)) for w in words)
    rows = jobs.headline_search(spark, folder, query).collect()
    close({(r.file, r.offset): r.score for r in rows}, expected)
    assert rows == sorted(rows, key=lambda r: -r.score)
    assert jobs.headline_search(spark, folder, " ").count() == 0


def test_stock_list(spark, folder):
    lines = spark.read.parquet(f"{folder}/news_raw.parquet").select(strip_noise(jobs.normalize_delimiters("value")).alias("line"))
    records, names, spellings = Counter(), defaultdict(Counter), defaultdict(set)
    for row in lines.collect():
        fields = row.line.split("  ")
        while fields and not fields[-1]:
            fields.pop()
        code = fields and re.sub("[ ,]", "", fields[0]).lower()
        if len(fields) in (5, 6) and code:
            records[code] += 1
            spellings[code].add(fields[0])
            name = fields[1].strip(" ")
            if len(fields) == 6 and name and not re.search("[0-9]", name):
                names[code][name] += 1
    expected = {code: (min(names[code], key=lambda n: (-names[code][n], n), default=None), sorted(spellings[code]), n)
                for code, n in records.items()}
    assert {r.stock: (r.name, r.spellings, r.records) for r in jobs.stock_list(spark, folder).collect()} == expected
