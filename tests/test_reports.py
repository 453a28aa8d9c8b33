"""Reports, ingest and readers on small hand-built rows, including odd ones.

Stocks, hosts and headlines below are made up for the test.
"""

import datetime
import os
import uuid

import pytest

from stockwords import jobs
from stockwords.functions.text import strip_noise
from stockwords.jobs import merged_index, ranked_words
from stockwords.operators import companies
from stockwords.operators import reports as R
from stockwords.operators.records import dedup_news_lines, parse_news
from stockwords.plans.ingest import ingest_news
from stockwords.sources.storage import scratch_path
from tests.conftest import data_dir

T0 = datetime.datetime(2017, 9, 5, 1, 0, 0)
ROWS = [
    ("f1", 0, T0, "sh1  2017-09-01  09:30  公告  http://n.example/1"),
    ("f1", 50, T0, "sh1  2017年9月4日  09:30  公告  http://n.example/2"),
    ("f1", 50, T0, "sh1  2017年9月4日  09:30  公告  http://n.example/2"),
    ("f2", 0, T0, "sh1  2017-09-01  09:30  公告  http://n.example/1"),
    ("f2", 60, T0, "  2017-09-01  09:30  公告  http://n.example/3"),
    ("f2", 90, T0, "sh2,  2017-02-30  09:30  公告  http://n.example/4"),
    ("f2", 99, T0, "only  three  fields"),
    ("f2", 120, T0, ""),
    ("f3", 0, T0, "sh3  09-01  09:30  公告  http://n.example/5"),
]


def news(spark):
    return spark.createDataFrame(ROWS, "file string, offset bigint, received_at timestamp, value string")


def test_duplicates_and_redeliveries(spark):
    df = news(spark)
    dup = {r.value: (r.rows, r.files) for r in R.duplicate_lines_report(df).collect()}
    assert dup == {ROWS[0][3]: (2, 2), ROWS[1][3]: (2, 1)}
    red = [tuple(r) for r in R.redelivered_files(df).collect()]
    assert red == [("f1", 2, 2)]
    assert dedup_news_lines(df).count() == 8


def test_rejected_lines_and_invalid_keys(spark):
    df = news(spark)
    rej = {r.fields: (r.lines, r.values) for r in R.rejected_lines_report(df).collect()}
    assert rej == {3: (1, 1), 0: (1, 1)}
    bad = {r.stock: (r.reason, r.records) for r in R.invalid_key_report(parse_news(df)).collect()}
    assert bad == {"": ("empty", 1), "sh2,": ("comma", 1)}


def test_late_news(spark):
    late = R.late_news_report(parse_news(news(spark), with_date=True), d=3).collect()
    assert sorted((r.file, r.offset, r.days_late) for r in late) == [("f1", 0, 4), ("f2", 0, 4)]


def test_ingest_once_each_with_reasons(spark):
    path = scratch_path(spark, "ingest-" + uuid.uuid4().hex)
    for _ in range(2):
        records, quarantine = ingest_news(news(spark), path)
    assert sorted((r.file, r.offset) for r in records.collect()) == [("f1", 0), ("f1", 50), ("f2", 0), ("f3", 0)]
    assert sorted((r.file, r.offset, r.reason) for r in quarantine.collect()) == [
        ("f2", 60, "stock"), ("f2", 90, "stock"), ("f2", 99, "fields"), ("f2", 120, "fields")]


def test_url_cleaning_report_pairs_the_url_field(spark):
    rows = ["sh1  2017-09-01  09:30  公告  http://n.example/a_b  ★", "sh1  2017-09-01  09:30  公告  http://n.example/c  ★",
            "sh1  2017-09-01  09:30  公告   http://n.example/d"]
    news = spark.createDataFrame([(v,) for v in rows], "value string")
    assert [tuple(r) for r in R.url_cleaning_report(news).collect()] == [("http://n.example/ab", "http://n.example/a_b", 1)]


def test_merging_the_same_lines_twice_leaves_the_index_unchanged(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    once = sorted(map(tuple, merged_index(spark, folder, str(tmp_path)).collect()))
    assert sorted(map(tuple, merged_index(spark, folder, str(tmp_path)).collect())) == once


def test_ranking_files_are_where_the_caller_says(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    ranked = [(r.word, r.freq) for r in ranked_words(spark, folder, 20, str(tmp_path)).collect()]
    assert [r.value for r in spark.read.text(f"{tmp_path}/text").collect()] == [f"{f}\t{w}" for w, f in ranked]
    assert spark.read.parquet(f"{tmp_path}/counts").count() > len(ranked) > 0


def test_nothing_is_written_for_a_threshold_that_is_no_integer(spark, tmp_path):
    with pytest.raises((TypeError, ValueError)):
        jobs.ranked_words(spark, data_dir("sf0.001"), k=2.5, output=str(tmp_path / "ranking"))
    assert not (tmp_path / "ranking").exists()


def test_noise_is_every_character_outside_the_kept_ranges(spark):
    points = [*range(0x250), *range(0x4df0, 0x4e10), *range(0x9f90, 0x9fb0), 0xe000, 0xffff, 0x10000, 0x10ffff]
    kept = spark.createDataFrame([("".join(map(chr, points)),)], "value string").select(strip_noise("value")).first()[0]
    assert kept == "".join(chr(p) for p in points if 0x20 <= p <= 0x3a or chr(p).isascii() and chr(p).isalpha() or 0x4e00 <= p <= 0x9fa5)


def test_published_times_are_parsed_once(spark):
    news = spark.range(3).selectExpr("'f' AS file", "id AS offset", "timestamp'2017-09-01 12:00:00' AS received_at",
                                     "concat('sh1  2017-09-01  09:30  公告  http://n.example/', id) AS value")
    found = R.published_records(news)
    assert found.count() == 3
    assert found._jdf.queryExecution().optimizedPlan().toString().count("HH:mm:ss") == 1
