"""Every job with reference SQL returns exactly what the SQL returns, at sf0.01."""

import pytest

from stockwords import jobs
from stockwords.jobs import reference_sql as Q
from tests.conftest import data_dir
from tests.helpers import diff, duck_rows, same_multiset, spark_rows

# (job, reference SQL, whether row order is part of the result)
CASES = [
    (jobs.keep_han_lines, Q.KEEP_HAN_SQL, False),
    (jobs.normalized_lines, Q.NORMALIZED_LINES_SQL, False),
    (jobs.noise_stripped_lines, Q.NOISE_STRIPPED_LINES_SQL, False),
    (jobs.news_records, Q.NEWS_RECORDS_SQL, False),
    (jobs.clean_lexicon, Q.CLEAN_LEXICON_SQL, False),
    (jobs.segmented_titles, Q.SEGMENTED_TITLES_SQL, False),
    (jobs.titles_without_stop_words, Q.TITLES_WITHOUT_STOP_WORDS_SQL, False),
    (jobs.title_token_postings, Q.TITLE_TOKEN_POSTINGS_SQL, False),
    (jobs.valid_key_postings, Q.VALID_KEY_POSTINGS_SQL, False),
    (jobs.all_word_counts, Q.ALL_WORD_COUNTS_SQL, False),
    (jobs.words_at_least, Q.WORDS_AT_LEAST_100_SQL, False),
    (jobs.ranked_words, Q.RANKED_WORDS_100_SQL, True),
    (jobs.ranked_words_deduplicated, Q.RANKED_WORDS_DEDUPLICATED_100_SQL, True),
    (jobs.ranked_title_words, Q.RANKED_TITLE_WORDS_100_SQL, True),
    (jobs.counts_in_ranking_order, Q.COUNTS_IN_RANKING_ORDER_SQL, True),
    (jobs.top_words, Q.TOP_20_WORDS_SQL, True),
    (jobs.word_counts_per_file, Q.WORD_COUNTS_PER_FILE_SQL, False),
    (jobs.word_counts_per_day, Q.WORD_COUNTS_PER_DAY_SQL, False),
    (jobs.word_lengths, Q.WORD_LENGTHS_SQL, False),
    (jobs.count_frequencies, Q.COUNT_FREQUENCIES_SQL, False),
    (jobs.stop_word_usage, Q.STOP_WORD_USAGE_SQL, False),
    (jobs.dictionary_coverage, Q.DICTIONARY_COVERAGE_SQL, False),
    (jobs.unknown_runs, Q.UNKNOWN_RUNS_20_SQL, False),
    (jobs.new_frequent_words, Q.NEW_FREQUENT_WORDS_100_SQL, True),
    (jobs.counts_with_saved, Q.COUNTS_WITH_SAVED_100_SQL, True),
    (jobs.word_stock_counts, Q.WORD_STOCK_COUNTS_SQL, False),
    (jobs.word_stock_urls, Q.WORD_STOCK_URLS_SQL, False),
    (jobs.headline_index, Q.HEADLINE_INDEX_SQL, True),
    (jobs.index_in_order, Q.HEADLINE_INDEX_SQL, True),
    (jobs.long_postings, Q.LONG_POSTINGS_SQL, False),
    (jobs.top_stocks_per_word, Q.TOP_10_STOCKS_PER_WORD_SQL, False),
    (jobs.top_words_per_stock, Q.TOP_10_WORDS_PER_STOCK_SQL, False),
    (jobs.largest_index_entries, Q.LARGEST_100_INDEX_ENTRIES_SQL, True),
    (jobs.lookup_words, Q.LOOKUP_WORDS_SQL, True),
    (jobs.search_articles, Q.SEARCH_ARTICLES_SQL, False),
    (jobs.word_spread, Q.WORD_SPREAD_SQL, False),
    (jobs.stock_volume, Q.STOCK_VOLUME_SQL, False),
    (jobs.duplicate_lines, Q.DUPLICATE_LINES_SQL, False),
    (jobs.redelivered, Q.REDELIVERED_SQL, False),
    (jobs.deduplicated_lines, Q.DEDUPLICATED_LINES_SQL, False),
    (jobs.rejected_lines, Q.REJECTED_LINES_SQL, False),
    (jobs.invalid_keys, Q.INVALID_KEYS_SQL, False),
    (jobs.late_news, Q.LATE_NEWS_3_SQL, False),
    (jobs.merged_saved_counts, Q.MERGED_SAVED_COUNTS_SQL, False),
    (jobs.ranked_saved_counts, Q.RANKED_SAVED_COUNTS_100_SQL, False),
    (jobs.saved_counts_roundtrip, Q.SAVED_COUNTS_SQL, False),
    (jobs.snapshot_entries, Q.SNAPSHOT_ENTRIES_SQL, False),
    (jobs.compacted_snapshot, Q.COMPACTED_SNAPSHOT_SQL, False),
    (jobs.snapshot_checks, Q.SNAPSHOT_CHECKS_SQL, False),
    (jobs.sorted_snapshot, Q.SORTED_SNAPSHOT_SQL, False),
    (jobs.merged_index, Q.MERGED_INDEX_SQL, False),
    (jobs.written_word_counts, Q.WRITTEN_WORD_COUNTS_100_SQL, False),
    (jobs.written_index, Q.WRITTEN_INDEX_SQL, False),
    (jobs.written_index_report_style, Q.WRITTEN_INDEX_REPORT_STYLE_SQL, False),
    (jobs.ingested_records, Q.INGESTED_RECORDS_SQL, False),
    (jobs.ingested_quarantine, Q.INGESTED_QUARANTINE_SQL, False),
    (jobs.word_first_seen, Q.WORD_FIRST_SEEN_SQL, False),
    (jobs.stock_daily_volume, Q.STOCK_DAILY_VOLUME_SQL, False),
    (jobs.word_trend_by_stock, Q.WORD_TREND_BY_STOCK_SQL, False),
]


ODD_CASES = [c for c in CASES if c[0].__name__ in {
    "news_records", "ranked_words", "headline_index", "top_words_per_stock", "compacted_snapshot",
    "snapshot_checks", "ingested_records", "ingested_quarantine", "late_news", "stop_word_usage"}]


@pytest.mark.parametrize("job,sql,ordered", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_job_matches_reference_sql_on_odd_rows(spark, job, sql, ordered):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ["news_raw", "lexicon", "stop_words", "index_snapshot", "saved_counts"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir('odd')}/{t}.parquet'")
    got = spark_rows(job(spark, data_dir("odd")))
    want = duck_rows(con, sql)
    assert same_multiset(got, want), diff(got, want)
    if ordered:
        assert got == want


def test_snapshot_rejects_keep_their_text(spark, duck):
    got = sorted(r.value for r in jobs.snapshot_rejects(spark, data_dir("sf0.01")).collect())
    assert got == sorted(r[0] for r in duck.execute(Q.SNAPSHOT_REJECTS_COUNT_SQL).fetchall())


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, duck, job, sql, ordered):
    got = spark_rows(job(spark, data_dir("sf0.01")))
    want = duck_rows(duck, sql)
    assert same_multiset(got, want), diff(got, want)
    if ordered:
        assert got == want
