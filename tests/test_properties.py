"""Laws of the operators, checked against brute-force Python versions on generated rows."""

import random
import re
import uuid

from pyspark.sql import Row
from pyspark.sql import functions as F

from stockwords.functions.segment import forward_longest_match
from stockwords.functions.text import keep_han, split_fields, trim_white_space
from stockwords.operators.counts import top_ranked
from stockwords.operators.dictionary import lexicon_clean
from stockwords.operators.sketches import approx_quantiles, approx_top_words
from stockwords.operators.tokens import remove_stop_words, segment
from stockwords.plans.inverted_index import inverted_index
from stockwords.plans.word_frequency import word_counts, word_frequency
from stockwords.sources.storage import scratch_path
from stockwords.sources.text_formats import (
    load_counts,
    read_index,
    read_word_counts,
    save_counts,
    write_index,
    write_word_counts,
)

HAN = "高速公路股份有限业绩告板块涨停银行的得在"
ALPHABET = HAN + "abST017 -★,.？"


def random_texts(n, seed, alphabet=ALPHABET, max_len=30):
    rnd = random.Random(seed)
    return [("".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, max_len))),) for _ in range(n)]


def random_words(n, seed):
    rnd = random.Random(seed)
    words = {"".join(rnd.choice(HAN) for _ in range(rnd.randint(1, 4))) for _ in range(n)}
    return sorted(words | {"ST", "S", "a0", "路,"})



def test_segmentation_tries_only_words_that_share_two_characters():
    class Counted(str):
        reads = 0

        def __getitem__(self, key):
            Counted.reads += 1
            return str.__getitem__(self, key)

    text = Counted("高速" * 50)
    assert forward_longest_match(["高" + "得" * n for n in range(1, 60)])(text) == list(text)
    assert Counted.reads <= 3 * len(text)

def reference_tokens(text, words):
    alternation = "|".join(re.escape(w) for w in sorted(words, key=lambda w: (-len(w), w)))
    return re.findall("(?:" + alternation + "|[A-Za-z0-9]+|[一-龥])", text or "")


def test_forward_longest_match_agrees_with_ordered_alternation():
    words = random_words(40, 1)
    tokenize = forward_longest_match(words)
    for (text,) in random_texts(2000, 2):
        assert tokenize(text) == reference_tokens(text, words)


def test_segmenting_a_column_matches_ordered_alternation(spark):
    words = random_words(40, 3)
    rows = random_texts(400, 4) + [("",), (None,)]
    df = spark.createDataFrame(rows, "text string")
    dictionary = spark.createDataFrame([(w,) for w in words], "word string")
    got = segment(df, "text", dictionary, out="t")
    expected = sorted((r[0] or "", tuple(reference_tokens(r[0], words))) for r in rows)
    assert sorted((r.text or "", tuple(r.t)) for r in got.collect()) == expected


def test_a_stop_list_of_150000_words(spark):
    stops = spark.range(150_000).selectExpr("concat('w', id) AS word")
    df = spark.createDataFrame([("w5 w149999 w150000 w5x",)], "text string")
    row = segment(df, "text", ["公告"], stop_words=stops).first()
    assert row.tokens == ["w150000", "w5x"]
    assert remove_stop_words(segment(df, "text", ["公告"]), stops).first().tokens == ["w150000", "w5x"]


def java_like_split(s):
    parts = s.split("  ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_split_fields_matches_left_to_right_split(spark):
    rows = random_texts(1500, 5, alphabet="a  \t", max_len=14) + [("",), ("    ",), ("   ",)]
    df = spark.createDataFrame(rows, "s string")
    for r in df.select("s", split_fields("s").alias("f")).collect():
        assert r.f == java_like_split(r.s), r.s


def test_keep_han_is_idempotent_and_han_only(spark):
    df = spark.createDataFrame(random_texts(300, 6) + [("🙂股﻿份\r",)], "s string")
    out = df.select(keep_han("s").alias("h")).select("h", keep_han("h").alias("h2")).collect()
    for r in out:
        assert r.h == r.h2 and all("一" <= c <= "龥" for c in r.h)
    assert "股份" in {r.h for r in out}


def test_trimming_matches_python_strip(spark):
    samples = [" a", "b　", "\tc\r", " d ", "e f", "", "  ", "\x1cg\x1f", "​h"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    assert [r.t for r in df.select(trim_white_space("s").alias("t")).collect()] == [s.strip() for s in samples]


def test_lexicon_clean_merges_and_drops(spark):
    lex = spark.createDataFrame([("股份", "n"), (" 股份", "v"), ("股份　", None), ("", None),
                                 (" ", "n"), ("ＩＰＯ", None), ("IPO", None)], "word string, tag string")
    got = {r.word: r.tags for r in lexicon_clean(lex).collect()}
    assert got == {"股份": ["n", "v"], "ＩＰＯ": [], "IPO": []}


def test_raising_k_only_removes_rows_and_partitioning_is_irrelevant(spark):
    words = random_words(30, 7)
    df = spark.createDataFrame(random_texts(500, 8), "value string")
    base = {r.word: r.freq for r in word_counts(df.repartition(1), words, ["的"]).collect()}
    assert base == {r.word: r.freq for r in word_counts(df.repartition(7), words, ["的"]).collect()}
    previous = None
    for k in (1, 2, 5, 20):
        got = {r.word: r.freq for r in word_frequency(df, words, ["的"], k=k).collect()}
        assert got == {w: f for w, f in base.items() if f >= k}
        assert previous is None or set(got) <= set(previous)
        previous = got


def test_index_lists_one_url_per_occurrence(spark):
    words = random_words(30, 9)
    rnd = random.Random(10)
    lines = [(f"sh{rnd.randint(1, 4)}  2017-09-01  09:30  {t}  http://n.example/{rnd.randint(1, 30)}",)
             for (t,) in random_texts(300, 11, alphabet=HAN + "ab7", max_len=12)]
    index = inverted_index(spark.createDataFrame(lines, "value string"), words, ["的"])
    for r in index.collect():
        assert len(r.urls) == r.freq and r.urls == sorted(r.urls)


def test_index_text_round_trip(spark):
    rows = [Row(word="公告", freq=2, stock="sh1", urls=["http://a/1", "http://a/2"]),
            Row(word="业绩", freq=1, stock="SH1 ", urls=["http://a/3"])]
    df = spark.createDataFrame(rows, "word string, freq bigint, stock string, urls array<string>")
    path = scratch_path(spark, "index-" + uuid.uuid4().hex)
    write_index(df, path)
    write_index(df, path)
    back, rejected = read_index(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    assert rejected.count() == 0


def test_word_count_text_round_trip_and_rejects(spark):
    df = spark.createDataFrame([("公告", 12), ("业绩", 3)], "word string, freq bigint")
    path = scratch_path(spark, "counts-" + uuid.uuid4().hex)
    write_word_counts(df, path, single_file=True)
    spark.createDataFrame([("",), ("x",), ("12x\tw",), ("99999999999999999999\tw",), ("5\t",)],
                          "value string").write.mode("append").text(path)
    back, rejected = read_word_counts(spark, path)
    assert sorted(map(tuple, back.collect())) == [("业绩", 3), ("公告", 12)]
    assert rejected.count() == 5


def test_top_ranked_keeps_ties(spark):
    rnd = random.Random(12)
    rows = [(f"g{rnd.randint(1, 3)}", f"w{i}", rnd.randint(1, 6)) for i in range(200)]
    df = spark.createDataFrame(rows, "g string, word string, freq bigint")
    got = sorted(tuple(r) for r in top_ranked(df, 3, by=("g",)).select("g", "word", "freq", "rank").collect())
    want = []
    for g, w, f in rows:
        rank = 1 + sum(1 for g2, _, f2 in rows if g2 == g and f2 > f)
        if rank <= 3:
            want.append((g, w, f, rank))
    assert got == sorted(want)
    overall = {r.word: r.rank for r in top_ranked(df, 5).collect()}
    assert overall == {w: 1 + sum(1 for *_, f2 in rows if f2 > f) for _, w, f in rows
                       if 1 + sum(1 for *_, f2 in rows if f2 > f) <= 5}


def test_heavy_hitters_meet_their_bounds(spark):
    rnd = random.Random(13)
    tokens = [f"w{min(int(rnd.paretovariate(1.1)), 5000)}" for _ in range(60000)]
    df = spark.createDataFrame([(t,) for t in tokens], "word string").repartition(5)
    theta, eps = 0.01, 0.002
    exact = {}
    for t in tokens:
        exact[t] = exact.get(t, 0) + 1
    n = len(tokens)
    got = {r.word: r.freq for r in approx_top_words(df, theta, eps).collect()}
    assert {w for w, f in exact.items() if f >= theta * n} <= set(got)
    for w, f in got.items():
        assert exact[w] >= (theta - eps) * n and abs(f - exact[w]) <= eps * n


def test_quantiles_meet_rank_bound(spark):
    rnd = random.Random(14)
    freqs = [rnd.randint(1, 1000) for _ in range(5000)]
    df = spark.createDataFrame([(f,) for f in freqs], "freq bigint")
    ordered = sorted(freqs)
    w = len(freqs)
    for r in approx_quantiles(df, "freq").collect():
        ranks = [i + 1 for i, f in enumerate(ordered) if f == r.freq]
        assert any(abs(k - r.p * w) <= 0.001 * w + 1 for k in ranks)


def test_news_dates(spark):
    from stockwords.operators.reports import news_date
    cases = {"2017-09-01": "2017-09-01", "2017/09/01": "2017-09-01", "2017年9月1日": "2017-09-01",
             "09-01": None, "2017-02-30": None, "2017-09/01": None, "2017年12月31日": "2017-12-31"}
    df = spark.createDataFrame([(k,) for k in cases], "date_text string")
    got = {r.date_text: (str(r.d) if r.d else None) for r in df.select("date_text", news_date().alias("d")).collect()}
    assert got == cases


def test_counts_save_and_load_in_each_format(spark):
    rows = [("公告", 3), ("公告", 3), ("业绩", 2**31 - 1)]
    df = spark.createDataFrame(rows, "word string, freq bigint")
    for fmt in ("parquet", "orc", "json", "sequencefile"):
        path = scratch_path(spark, "saved-" + fmt + "-" + uuid.uuid4().hex)
        save_counts(df, path, fmt)
        if fmt != "sequencefile":
            save_counts(df, path, fmt)
        assert sorted(map(tuple, load_counts(spark, path, fmt).collect())) == sorted(rows)


def _part_lines(path):
    import os
    local = path[len("file:"):] if path.startswith("file:") else path
    out = []
    for name in sorted(f for f in os.listdir(local) if f.startswith("part-")):
        with open(os.path.join(local, name), encoding="utf-8", newline="") as fh:
            text = fh.read()
        assert text == "" or text.endswith("\n")
        out.extend(text.split("\n")[:-1])
    return out


def test_written_files_in_name_order_are_globally_ordered(spark):
    rnd = random.Random(17)
    rows = [(f"w{i:04d}", rnd.randint(1, 50)) for i in range(3000)]
    ranked = spark.createDataFrame(rows, "word string, freq bigint").repartition(6)
    from stockwords.operators.counts import rank_by_frequency
    path = scratch_path(spark, "ordered-" + uuid.uuid4().hex)
    write_word_counts(rank_by_frequency(ranked), path)
    want = [f"{f}\t{w}" for w, f in sorted(rows, key=lambda r: (-r[1], r[0]))]
    assert _part_lines(path) == want
    index_rows = [(f"词{i % 40}", f"sh{i % 7}", rnd.randint(1, 9), [f"http://n.example/{i}"]) for i in range(500)]
    index_rows = list({(r[0], r[1]): r for r in index_rows}.values())
    from stockwords.operators.index import sort_index
    idx = spark.createDataFrame(index_rows, "word string, stock string, freq bigint, urls array<string>").repartition(5)
    path2 = scratch_path(spark, "ordered-index-" + uuid.uuid4().hex)
    write_index(sort_index(idx), path2)
    ordered = sorted(index_rows, key=lambda r: (r[1], ))
    ordered = sorted(ordered, key=lambda r: -r[2])
    ordered = sorted(ordered, key=lambda r: r[0], reverse=True)
    assert _part_lines(path2) == [f"{w} {f}\t{s},{u[0]} " for w, s, f, u in ordered]


def reference_fields(line):
    clean = re.sub(r"[^a-zA-Z0-9一-龥 -/:]", "", line.replace("\t", "  "))
    return java_like_split(clean)


def test_parse_news_matches_python_parser(spark):
    from stockwords.operators.records import news_fields, parse_news
    rnd = random.Random(18)
    pieces = ["sh600001", "sz2,", "", " ", "2017-09-01", "09:30", "公告★", "a_b?id=4", "http://n.example/x"]
    lines = []
    for _ in range(800):
        n = rnd.randint(0, 8)
        seps = [rnd.choice(["  ", "\t", "   ", "    ", " "]) for _ in range(n)]
        line = "".join(rnd.choice(pieces) + s for s in seps)
        lines.append((line,))
    df = spark.createDataFrame(lines, "value string")
    got = sorted((r.value, r.f) for r in df.select("value", news_fields("value").alias("f")).collect())
    assert got == sorted((v, reference_fields(v)) for (v,) in lines)
    recs = sorted((r.stock, r.title, r.url) for r in parse_news(df).collect())
    want = sorted((f[0], f[-2], f[-1]) for f in (reference_fields(v) for (v,) in lines) if len(f) in (5, 6))
    assert recs == want


def test_lexicon_cleaning_report_lists_what_changed(spark):
    from stockwords.operators.dictionary import lexicon_cleaning_report
    raw = ["股份", " 股份", "股份\r", "公司", "", "　", "IPO", "IPO"]
    df = spark.createDataFrame([(w,) for w in raw], "word string")
    def key(row):
        return tuple("" if x is None else str(x) for x in row)

    got = sorted(((r.raw, r.word, r.action, r.rows) for r in lexicon_cleaning_report(df).collect()), key=key)
    assert got == sorted([(" 股份", "股份", "trimmed", 1), ("股份\r", "股份", "trimmed", 1),
                          ("", "", "dropped", 1), ("　", "", "dropped", 1),
                          (None, "股份", "repeat", 2), (None, "IPO", "repeat", 1)], key=key)


def test_single_file_is_in_ranking_order_from_many_partitions(spark):
    rows = [(f"w{i:04d}", i * 7919 % 50) for i in range(3000)]
    path = scratch_path(spark, "single-" + uuid.uuid4().hex)
    write_word_counts(spark.createDataFrame(rows, "word string, freq bigint").repartition(7), path, single_file=True)
    assert _part_lines(path) == [f"{f}\t{w}" for w, f in sorted(rows, key=lambda r: (-r[1], r[0]))]


def test_counts_followed_by_a_line_end_are_rejected(spark):
    from stockwords.sources.text_formats import parse_index_lines, parse_word_counts
    index = spark.createDataFrame([("公告 12\r\tsh1,u ",), ("公告 12\n\tsh1,u ",), ("公告 12\tsh1,u ",)], "value string")
    assert [r.reject for r in parse_index_lines(index).collect()] == ["bad count", "bad count", None]
    counts = spark.createDataFrame([("12\r\t公告",), ("12\t公告",)], "value string")
    assert [r.reject for r in parse_word_counts(counts).collect()] == ["bad count", None]


def test_distinct_words_of_small_groups_are_close(spark):
    from stockwords.operators.sketches import approx_distinct_per_group
    rows = [(f"s{g}", f"w{g}-{i}") for g in range(2, 600) for i in range(2 + g % 19)] * 2
    df = spark.createDataFrame(rows, "stock string, word string")
    for r in approx_distinct_per_group(df, "stock", "word").collect():
        exact = 2 + int(r.stock[1:]) % 19
        assert abs(r.distinct_words - exact) <= 0.05 * exact
