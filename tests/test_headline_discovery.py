"""New words, probable splits, phrases, companies, volume and followups against plain-Python versions."""

import datetime
import math
import re
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest

from stockwords import jobs
from stockwords.functions.lattice import most_probable
from stockwords.functions.segment import forward_longest_match
from stockwords.operators.articles import article_overlap, news_volume_levels
from stockwords.operators.companies import leading_stocks, phrases_in, similar_company_names
from stockwords.operators.phrases import search_phrases
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def records(spark, folder):
    return jobs._records(spark, folder).collect()


@pytest.fixture(scope="module")
def words(spark, folder):
    return [r.word for r in jobs.clean_lexicon(spark, folder).collect()]


# New words ------------------------------------------------------------------------

def plain_new_words(titles, known, m, c, h, longest):
    runs = [run for title in titles for run in re.findall("[一-龥]+", title)]
    total, freq, sides = sum(map(len, runs)), Counter(), defaultdict(lambda: (Counter(), Counter()))
    for number, run in enumerate(runs):
        for i in range(len(run)):
            for j in range(i + 1, min(len(run), i + longest) + 1):
                freq[run[i:j]] += 1
                if j > i + 1:
                    before, after = sides[run[i:j]]
                    before[run[i - 1] if i else (number, "start")] += 1
                    after[run[j] if j < len(run) else (number, "end")] += 1
    entropy = lambda counts: -sum(n / sum(counts.values()) * math.log2(n / sum(counts.values())) for n in counts.values())
    found = {}
    for word, (before, after) in sides.items():
        if freq[word] >= m and word not in known:
            cohesion = min(freq[word] * total / (freq[word[:i]] * freq[word[i:]]) for i in range(1, len(word)))
            if cohesion >= c and entropy(before) >= h and entropy(after) >= h:
                found[word] = (freq[word], pytest.approx(cohesion), pytest.approx(entropy(before), abs=1e-9), pytest.approx(entropy(after), abs=1e-9))
    return found


def found_words(found):
    return {r.word: tuple(r)[1:] for r in found.collect()}


# Most probable splits ----------------------------------------------------------------

def every_split(text, known):
    """All token lists that the rules allow."""
    if not text:
        return [[]]
    ends = {len(w) for w in known if text.startswith(w)}
    run = re.match("[A-Za-z0-9]+", text)
    ends |= {run.end()} if run else {1} if "一" <= text[0] <= "龥" else set()
    if not ends:
        return every_split(text[1:], known)
    return [[text[:end], *rest] for end in ends for rest in every_split(text[end:], known)]


def test_probable_split_equals_trying_all():
    known = {"ab": 0, "b1": 0, "中国": 0, "国人": 0, "中国人": 0, "人": 0, "·中": 0}
    counts = {"中国": 5, "人": 9, "国人": 7, "中": 3, "ab": 2, "1": 4, "a": 50}
    total = sum(counts.values())
    tokenize = most_probable(known, counts, total)
    log_p = lambda tokens: sum(math.log((counts.get(t, 0) + 1) / (total + len(known) + 1)) for t in tokens)
    for letters in product("ab1中国人· ", repeat=5):
        text = "".join(letters)
        splits = every_split(text, known)
        best = max(map(log_p, splits))
        equal = [s for s in splits if log_p(s) > best - 1e-9]
        tokens, found = tokenize(text)
        assert tokens == max(equal, key=lambda s: [len(t) for t in s]) and found == pytest.approx(best)
    assert tokenize(None) == ([], 0.0) == tokenize("  ")


def test_probable_titles_are_never_less_likely_than_longest_matches(spark, folder, records, words):
    saved = Counter()
    for r in spark.read.parquet(f"{folder}/saved_counts.parquet").collect():
        saved[r.word] += r.freq
    size = math.log(sum(saved.values()) + len(words) + 1)
    longest, titles = forward_longest_match(words), {(r.file, r.offset): r.title for r in records}
    rows = jobs.most_probable_titles(spark, folder).collect()
    assert len(rows) == len(records)
    for r in rows:
        value = lambda tokens: sum(math.log(saved[t] + 1) - size for t in tokens)
        assert r.log_p == pytest.approx(value(r.tokens), abs=1e-6) and r.log_p >= value(longest(titles[r.file, r.offset])) - 1e-6


# Phrases ------------------------------------------------------------------------------

def test_phrases_equal_a_scan_of_all_titles(spark, folder, records, words, tmp_path):
    tokenize = forward_longest_match(words)
    titles = {(r.file, r.offset): tokenize(r.title) for r in records}
    pairs = Counter(pair for tokens in titles.values() for pair in zip(tokens, tokens[1:]))
    phrases = ["".join(pair) for pair, _ in pairs.most_common(12)] + ["公告", "公告公告", "", "·", "减持 计划"]

    def expected(phrases):
        found = {}
        for phrase in set(phrases):
            asked = tokenize(phrase)
            for place, tokens in titles.items():
                hits = sum(tokens[i:i + len(asked)] == asked for i in range(len(tokens) - len(asked) + 1)) if asked else 0
                if hits:
                    found[phrase, *place] = hits
        return found

    found = {(r.phrase, r.file, r.offset): r.hits for r in jobs.phrase_search(spark, folder, [*phrases, *phrases], str(tmp_path)).collect()}
    assert found and found == expected(phrases)
    again = search_phrases(spark, str(tmp_path), {"公告": ["公告"]})
    assert {(r.phrase, r.file, r.offset): r.hits for r in again.collect()} == expected(["公告"])


def test_phrase_search_reads_only_the_lists_of_its_words(spark, tmp_path):
    jobs.phrase_search(spark, data_dir("sf0.001"), index=str(tmp_path)).count()
    plan = search_phrases(spark, str(tmp_path), {"公告": ["公告"]})._jdf.queryExecution().toString()
    assert re.search(r"PartitionFilters: \[.*list#\d+ = \d+", plan) and "PushedFilters: [IsNotNull(word), EqualTo(word,公告)" in plan


# Companies ------------------------------------------------------------------------------

def test_mentions_equal_a_test_of_every_name(spark, folder, records):
    names = [(r.stock, r.name) for r in jobs.stock_list(spark, folder).collect() if r.name]
    expected = {(r.file, r.offset, r.stock, code, name, sum(r.title.startswith(name, i) for i in range(len(r.title))))
                for r in records for code, name in names if name in r.title}
    assert {tuple(r) for r in jobs.named_companies(spark, folder).collect()} == expected


def test_a_large_watch_list_with_overlapping_phrases(spark):
    phrases = [f"{i:05}" for i in range(100_000)] + ["a", "aa", "ba", ""]
    table = spark.createDataFrame([("aaab",), ("x123456",), (None,), ("",)], "text string")
    found = [{f.phrase: f.n for f in r[0]} for r in table.select(phrases_in("text", phrases)).collect()]
    assert found == [{"a": 3, "aa": 2}, {"12345": 1, "23456": 1}, {}, {}]
    assert table.select(phrases_in("text", [])).first()[0] == []


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("d", [1, 2])
def test_similar_names_equal_comparing_all_pairs(spark, d):
    names = Counter(["乐路证券", "乐路证卷", "乐路证", "路证券", "证券", "乐路证券", "乐乐", "乐", "路", "A股", "a股", "乐路", "路乐证券", "𠀀证券"])
    lines = [(f"sh1  {name}  2017-09-01  10:00  title  url",) for name in names.elements()] + [("sh1  2017-09-01  10:00  title  url",)]
    clean = Counter({re.sub("[^a-zA-Z0-9一-龥]", "", name): 0 for name in names})
    for name, n in names.items():
        clean[re.sub("[^a-zA-Z0-9一-龥]", "", name)] += n
    expected = {(a, b, edits(a, b), clean[a], clean[b]) for a, b in combinations(sorted(clean), 2) if edits(a, b) <= d}
    assert {tuple(r) for r in similar_company_names(spark.createDataFrame(lines, "value string"), d).collect()} == expected


def test_leading_stocks_equal_a_power_iteration(spark):
    links = [("A ", "b"), ("a", "b"), ("a", "c"), ("b", "c"), ("c", "a"), ("d", "a"), ("d", "d"), ("", "a"), ("e", "e")]
    codes = ["a", "b", "c", "d", "e", "f"]
    weights = Counter((a.strip().lower(), b) for a, b in links if a.strip() and a.strip().lower() != b)
    out = Counter()
    for (a, _), w in weights.items():
        out[a] += w
    score = dict.fromkeys(codes, 1 / 6)
    for _ in range(300):
        silent = sum(score[a] for a in codes if not out[a])
        score = {b: 0.15 / 6 + 0.85 * (sum(score[a] * w / out[a] for (a, to), w in weights.items() if to == b) + silent / 6) for b in codes}
    mentions = spark.createDataFrame(links, "stock string, company string")
    directory = spark.createDataFrame([(c,) for c in codes], "stock string")
    rows = leading_stocks(mentions, directory).collect()
    assert {r.stock: r.score for r in rows} == {c: pytest.approx(s, rel=1e-4) for c, s in score.items()}
    assert [r.score for r in rows] == sorted((r.score for r in rows), reverse=True)
    assert leading_stocks(mentions.where("false"), directory.where("false")).count() == 0


@pytest.mark.parametrize("job, operator", [(jobs.stock_leaders, "leading_stocks"), (jobs.recovered_stocks, "recover_stocks")])
def test_the_news_is_parsed_once_for_the_stock_list(spark, monkeypatch, job, operator):
    given = []
    monkeypatch.setattr(jobs.companies, operator, lambda first, directory, *rest: given.append(directory))
    job(spark, data_dir("odd"))
    assert given[0].count() and not [name for name in given[0].inputFiles() if "news_raw" in name]


# Volume, articles and followups -------------------------------------------------------------

def test_volume_on_every_level(spark, folder, records):
    expected = defaultdict(lambda: (Counter(), set()))
    for r in records:
        values = (r.received_at.date().replace(day=1), r.stock, r.url.split("://", 1)[1].split("/")[0].lower() if "://" in r.url else None)
        for chosen in product([True, False], repeat=3):
            level = ",".join(name for name, use in zip(("month", "stock", "site"), chosen) if use)
            rows, urls = expected[level, *(v if use else None for v, use in zip(values, chosen))]
            rows["n"] += 1
            urls.add(r.url)
    found = {tuple(r)[:4]: tuple(r)[4:] for r in jobs.volume_levels(spark, folder).collect()}
    assert found == {key: (rows["n"], len(urls)) for key, (rows, urls) in expected.items()}


def test_urls_are_multiplied_by_the_levels_with_a_site_only(spark):
    rows = [(datetime.datetime(2017, 9, d), stock, url) for d, stock, url in ((1, "a", "http://x/1"), (2, "b", "http://x/1"), (2, "b", "http://y/1"), (3, "b", "1"))]
    volume = news_volume_levels(spark.createDataFrame(rows, "received_at timestamp, stock string, url string"))
    assert [tuple(r)[4:] for r in volume.where("level = ''").collect()] == [(4, 3)]
    expands = [line for line in volume._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Expand" in line and "url#" in line]
    assert [line.count("], [") for line in expands] == [4]  # one for each way of grouping


def test_overlap_of_any_days_and_stocks(spark, folder, records, tmp_path):
    jobs.shared_articles(spark, folder, output=str(tmp_path)).count()
    day, busy = datetime.date, [stock for stock, _ in Counter(r.stock for r in records).most_common(3)]
    selections = {"all": (day(2017, 1, 1), day(2018, 1, 1), None), "late": (day(2017, 9, 15), day(2017, 12, 31), None),
                  "busy": (day(2017, 1, 1), day(2017, 10, 31), busy), "none": (day(2016, 1, 1), day(2016, 1, 2), None)}
    urls = {name: {r.url for r in records if first <= r.received_at.date() <= last and (stocks is None or r.stock in stocks)}
            for name, (first, last, stocks) in selections.items()}
    found = {(r.a, r.b): tuple(r)[2:] for r in article_overlap(spark, str(tmp_path), selections).collect()}
    assert found.keys() == set(combinations(sorted(selections), 2))
    for (a, b), row in found.items():
        a, b = urls[a], urls[b]
        assert all(abs(x - len(y)) <= 0.05 * len(a | b) for x, y in zip(row, (a, b, a & b, a | b, a - b)))


def test_followups_equal_a_nested_loop(spark, folder):
    news = {(r.file, r.offset): r.value for r in jobs._news(spark, folder).collect()}
    tokens = {(r.file, r.offset): r.tokens for r in jobs.titles_without_stop_words(spark, folder).collect()}
    keep = re.compile("[^a-zA-Z0-9\x20-\x2f:一-龥]")
    by_stock = defaultdict(list)
    for place, value in news.items():
        fields = keep.sub("", value.replace("\t", "  ")).split("  ")
        while fields and not fields[-1]:
            fields.pop()
        if len(fields) in (5, 6) and fields[0] and "," not in fields[0]:
            date, time = (fields[len(fields) - 4 + i].strip(" ") for i in (0, 1))
            date = re.fullmatch(r"(\d{4})(?:-(\d\d)-(\d\d)|/(\d\d)/(\d\d)|年(\d\d?)月(\d\d?)日)", date)
            time = re.fullmatch(r"(\d\d):(\d\d)(?::(\d\d))?", time)
            try:
                at = datetime.datetime(*(int(x) for x in (*filter(None, date.groups()), *(time.groups("0")))))
            except (AttributeError, ValueError):
                continue
            by_stock[fields[0]].append((place, at))
    expected = {(stock, *a, *b, int((t - s).total_seconds())) for stock, rows in by_stock.items() for a, s in rows if "停牌" in tokens[a]
                for b, t in rows if 0 < (t - s).total_seconds() <= 3600}
    found = jobs.news_after_halts(spark, folder)
    got = {tuple(r) for r in found.collect()}
    assert (got - expected, expected - got) == (set(), set())
    assert "CartesianProduct" not in found._jdf.queryExecution().toString()
