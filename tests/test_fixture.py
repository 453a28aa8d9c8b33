"""Hand-built news lines covering both layouts, malformed lines and the edge cases.

All stocks, hosts and headlines below are made up for the test.
"""

import pytest

from stockwords.operators.records import parse_news
from stockwords.plans.inverted_index import inverted_index
from stockwords.plans.word_frequency import word_frequency
from stockwords.sources.text_formats import index_line

DICTIONARY = ["股份有限公司", "上市公司", "有限公司", "高速公路", "股份", "公告", "公司", "有限", "上市",
              "科技", "股市", "板块", "涨停", "业绩", "高速", "公路", "银行"]
STOP_WORDS = ["的", "得", "在"]

LINES = [
    "sh600001  2017-09-01  09:30  高速公路的业绩公告  http://n.example/1",
    "sh600001\t2017-09-02\t10:00\t高速公路板块涨停，高速公路\thttp://n.example/2",
    "sz000002  银行  2017-09-03  11:00  高速公路公告  http://n.example/3",
    "sz000002  2017-09-04  12:00  业绩2017公告  http://n.example/a_b?id=4",
    "sz000002  2017-09-05  13:00  涨停  http://n.example/5    ",
    "sh600003  2017-09-06  科技公告  http://n.example/6",
    "sh600003  x  y  2017-09-07  14:00  科技  http://n.example/7",
    "  2017-09-08  15:00  银行  http://n.example/8",
    "sh6,004  2017-09-09  15:30  银行  http://n.example/9",
    "sh600005  2017-09-10  16:00  股-份在得  http://n.example/10",
    "sh600005  2017-09-11  16:30  科技 ★ 板块  http://n.example/11",
    "",
]

RANKING_K1 = [(4, "公告"), (4, "高速公路"), (3, "科技"), (3, "银行"), (2, "业绩"), (2, "板块"), (2, "涨停"), (1, "股份")]

INDEX_LINES = [
    "高速公路 3\tsh600001,http://n.example/1 http://n.example/2 http://n.example/2 ",
    "高速公路 1\tsz000002,http://n.example/3 ",
    "股 1\tsh600005,http://n.example/10 ",
    "涨停 1\tsh600001,http://n.example/2 ",
    "涨停 1\tsz000002,http://n.example/5 ",
    "板块 1\tsh600001,http://n.example/2 ",
    "板块 1\tsh600005,http://n.example/11 ",
    "公告 2\tsz000002,http://n.example/3 http://n.example/abid4 ",
    "公告 1\tsh600001,http://n.example/1 ",
    "份 1\tsh600005,http://n.example/10 ",
    "业绩 1\tsh600001,http://n.example/1 ",
    "业绩 1\tsz000002,http://n.example/abid4 ",
    "2017 1\tsz000002,http://n.example/abid4 ",
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame([(v,) for v in LINES] + [(None,)], "value string")


def test_ranking_k1(spark, lines):
    got = [(r.freq, r.word) for r in word_frequency(lines, DICTIONARY, STOP_WORDS, k=1).collect()]
    assert got == RANKING_K1


def test_ranking_k3_keeps_first_four(spark, lines):
    got = [(r.freq, r.word) for r in word_frequency(lines, DICTIONARY, STOP_WORDS, k=3).collect()]
    assert got == RANKING_K1[:4]


def test_k_must_be_an_integer(spark, lines):
    for bad in ["3", 2.5, True]:
        with pytest.raises(TypeError):
            word_frequency(lines, DICTIONARY, STOP_WORDS, k=bad)


def test_parser_keeps_nine_records(spark, lines):
    recs = parse_news(lines).collect()
    assert len(recs) == 9
    assert {r.url for r in recs} >= {"http://n.example/abid4", "http://n.example/5"}
    assert {r.stock for r in recs} >= {"", "sh6,004"}


def test_index_lines_in_order(spark, lines):
    index = inverted_index(lines, DICTIONARY, STOP_WORDS)
    got = [r[0] for r in index.select(index_line().alias("line")).collect()]
    assert got == INDEX_LINES


def test_counts_are_exact_across_files(spark):
    # A word 60 times in one file and 40 in another counts 100; 40 and 40 counts 80.
    rows = [("公告",)] * 60 + [("公告",)] * 40 + [("业绩",)] * 40 + [("业绩",)] * 40
    df = spark.createDataFrame(rows, "value string").repartition(2)
    got = {r.word: r.freq for r in word_frequency(df, ["公告", "业绩"], [], k=50).collect()}
    assert got == {"公告": 100, "业绩": 80}


def test_urls_with_commas_count_once(spark):
    df = spark.createDataFrame([("sh600001  2017-09-01  09:30  公告  http://n.example/a,7",),
                                ("sh600001  2017-09-01  09:30  公告  http://n.example/a,b",),
                                ("sh600001,  2017-09-01  09:30  公告  http://n.example/c",)], "value string")
    rows = inverted_index(df, ["公告"], []).collect()
    assert [(r.word, r.freq, r.stock, r.urls) for r in rows] == [
        ("公告", 2, "sh600001", ["http://n.example/a,7", "http://n.example/a,b"])]
