"""Ready-to-run jobs over a folder of the project's tables.

Each function takes a SparkSession and a folder holding ``news_raw``,
``lexicon``, ``stop_words``, ``index_snapshot`` and ``saved_counts`` as
Parquet (``<folder>/<name>.parquet``) and returns the job's result as a
DataFrame.  Jobs that write files take an ``output`` folder; without one they
write to a new folder under the cluster's shared one (``spark.checkpoint.dir``).
The setting ``spark.stockwords.inputPartitions`` spreads small inputs over more tasks.

news_raw: file, offset, received_at, value (one raw crawled line per row)
lexicon: word, tag (the segmentation dictionary)
stop_words: word
index_snapshot: value (index text lines from an earlier run)
saved_counts: word, freq (word counts saved by earlier runs)
"""

from __future__ import annotations

from calendar import monthrange
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwords.functions.lattice import segment_most_probable
from stockwords.functions.text import HAN_CLASS, keep_han, normalize_delimiters, strip_noise, utc_date
from stockwords.operators import articles as A
from stockwords.operators import companies
from stockwords.operators import counts as C
from stockwords.operators import index as I
from stockwords.operators import reports as R
from stockwords.operators import sketches as S
from stockwords.operators import vocabulary as V
from stockwords.operators.dictionary import (
    clean_stop_words,
    dictionary_words,
    lexicon_clean,
    lexicon_cleaning_report,
    single_char_words,
)
from stockwords.operators.phrases import search_phrases, write_phrase_index
from stockwords.operators.records import dedup_news_lines, drop_invalid_keys, parse_news, valid_stock
from stockwords.operators.search import search_headlines
from stockwords.operators.tokens import explode_tokens, segment, spread
from stockwords.plans.ingest import ingest_news, record_titles, split_ingest
from stockwords.plans.inverted_index import add_to_index, index_postings, inverted_index
from stockwords.plans.tokens import line_tokens, line_words, title_tokens
from stockwords.plans.word_frequency import word_counts, word_frequency
from stockwords.sources import text_formats as T
from stockwords.sources.storage import scratch_path
from stockwords.sources.tables import read_table


def _news(spark, folder):
    partitions = spark.conf.get("spark.stockwords.inputPartitions", None)
    return spread(read_table(spark, folder, "news_raw"), partitions and int(partitions), ("file", "offset"))


def _lexicon(spark, folder):
    return read_table(spark, folder, "lexicon")


def _stops(spark, folder):
    return read_table(spark, folder, "stop_words")


def _line_counts(spark, folder, by=()):
    return word_counts(_news(spark, folder), _lexicon(spark, folder), _stops(spark, folder), by=by)


def _postings(spark, folder, keep=()):
    return index_postings(_news(spark, folder), _lexicon(spark, folder), _stops(spark, folder), keep=keep)


# Cleaning and parsing -------------------------------------------------------

def keep_han_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each line reduced to its Han characters: file, offset, han."""
    return _news(spark, folder).select("file", "offset", keep_han("value").alias("han"))


def normalized_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each line with tabs turned into two spaces: file, offset, line."""
    return _news(spark, folder).select("file", "offset", normalize_delimiters("value").alias("line"))


def noise_stripped_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each normalized line with characters outside the kept set deleted: file, offset, line."""
    return _news(spark, folder).select("file", "offset", strip_noise(normalize_delimiters("value")).alias("line"))


def news_records(spark: SparkSession, folder: str) -> DataFrame:
    """Headline records of 5- and 6-field lines: file, offset, stock, title, url."""
    return parse_news(_news(spark, folder).select("file", "offset", "value"))


def clean_lexicon(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The dictionary as segmentation uses it: word, tags; what cleaning changed goes to ``output``."""
    lexicon_changes(spark, folder).write.mode("overwrite").parquet(output or scratch_path(spark, "lexicon_changes"))
    return lexicon_clean(_lexicon(spark, folder))


def lexicon_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What cleaning did to the raw dictionary: raw, word, action, rows."""
    return lexicon_cleaning_report(_lexicon(spark, folder))


# Tokens ----------------------------------------------------------------------

def segmented_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Forward longest-match tokens of every record title, stop words in: file, offset, tokens."""
    return title_tokens(_news(spark, folder), _lexicon(spark, folder), None,
                        keep=("file", "offset")).select("file", "offset", "tokens")


def titles_without_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Title tokens with stop words removed, order and repeats kept: file, offset, tokens."""
    return title_tokens(_news(spark, folder), _lexicon(spark, folder), _stops(spark, folder),
                        keep=("file", "offset")).select("file", "offset", "tokens")


def title_token_postings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per kept title token: file, offset, pos, word, stock, url (all stocks)."""
    toks = title_tokens(_news(spark, folder), _lexicon(spark, folder), _stops(spark, folder),
                        keep=("file", "offset"))
    return explode_tokens(toks, keep=("file", "offset", "stock", "url")).select(
        "file", "offset", "pos", "word", "stock", "url")


def valid_key_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Title postings whose word-stock key is usable: file, offset, pos, word, stock, url."""
    return drop_invalid_keys(title_token_postings(spark, folder))


# The word ranking ----------------------------------------------------------------

def all_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact count of every kept word of the cleaned lines: word, freq."""
    return _line_counts(spark, folder)


def words_at_least(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """Words counted at least k times, unordered: word, freq."""
    return C.min_frequency(_line_counts(spark, folder), k)


def ranked_words(spark: SparkSession, folder: str, k: int = 100, output: str | None = None) -> DataFrame:
    """The word ranking: words seen at least k times, most frequent first: word, freq.

    Writes all counts, unsorted, to ``<output>/counts`` for later runs and the
    ranking as 'freq<TAB>word' lines to ``<output>/text``.
    """
    k = C.check_k(k)  # before anything is counted or written
    output = output or scratch_path(spark, "ranking")
    T.save_counts(_line_counts(spark, folder), f"{output}/counts")
    ranked = C.rank_by_frequency(C.min_frequency(T.load_counts(spark, f"{output}/counts"), k))
    T.write_word_counts(ranked, f"{output}/text")
    return ranked


def ranked_words_deduplicated(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ranking with re-delivered copies of a line counted once: word, freq."""
    news = dedup_news_lines(_news(spark, folder))
    return word_frequency(news, _lexicon(spark, folder), _stops(spark, folder), k)


def ranked_title_words(spark: SparkSession, folder: str, k: int = 100, output: str | None = None) -> DataFrame:
    """The ranking over record titles only, also written as 'freq<TAB>word' lines: word, freq."""
    ranked = word_frequency(_news(spark, folder), _lexicon(spark, folder), _stops(spark, folder), k,
                            scope="title")
    return _saved_ranking(spark, ranked, output or scratch_path(spark, "title_ranking"))


def _saved_ranking(spark, ranked: DataFrame, root: str) -> DataFrame:
    """Save a (word, freq) ranking, write its text lines, and return it from the saved copy.

    Saving first means the text and the returned rows come from one
    evaluation of the plan.
    """
    T.save_counts(ranked, root + "/table")
    saved = C.rank_by_frequency(T.load_counts(spark, root + "/table"))
    T.write_word_counts(saved, root + "/text")
    return saved


def counts_in_ranking_order(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """Counts of at least k in the ranking's printed layout: freq, word."""
    return C.sort_by_frequency(C.min_frequency(_line_counts(spark, folder), k))


def top_words(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k most frequent words with rank, ties kept: word, freq, rank."""
    return C.top_k_words(_line_counts(spark, folder), k)


def word_counts_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Kept words per crawled file: file, word, freq."""
    return _line_counts(spark, folder, by=("file",)).select("file", "word", "freq")


def word_counts_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Kept words per UTC arrival day: day, word, freq."""
    news = _news(spark, folder).withColumn("day", utc_date("received_at"))
    return word_counts(news, _lexicon(spark, folder), _stops(spark, folder), by=("day",)).select("day", "word", "freq")


def word_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """When each kept word first arrived: word, first_day (UTC), days (with it), freq."""
    daily = word_counts_per_day(spark, folder)
    return daily.groupBy("word").agg(F.min("day").alias("first_day"),
                                     F.count("*").alias("days"),
                                     F.sum("freq").cast("bigint").alias("freq"))


def stock_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Headline records and distinct articles per usable stock and UTC arrival day."""
    recs = parse_news(_news(spark, folder).select("received_at", "value"))
    recs = recs.where((F.col("stock") != "") & ~F.col("stock").contains(","))
    return (recs.groupBy("stock", utc_date("received_at").alias("day"))
            .agg(F.count("*").alias("records"), F.countDistinct("url").alias("urls")))


def word_trend_by_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Daily title word counts per usable stock: stock, day (UTC arrival), word, freq."""
    posts = _postings(spark, folder, keep=("received_at",))
    return (posts.groupBy("stock", utc_date("received_at").alias("day"), "word")
            .agg(F.count("*").alias("freq")))


def word_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Counted words by length: length, words, occurrences."""
    return C.word_length_profile(_line_counts(spark, folder))


def count_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """How many words occur exactly f times: freq, words."""
    return C.frequency_of_frequencies(_line_counts(spark, folder))


def stop_word_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens each stop word removes from the cleaned lines: word, hits (0 when unused)."""
    hits = C.count_words(line_words(_news(spark, folder), _lexicon(spark, folder), None)).withColumnRenamed("freq", "hits")
    return (clean_stop_words(_stops(spark, folder)).join(hits, "word", "left")
            .select("word", F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits")))


def dictionary_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of the cleaned text covered by dictionary words.

    In line scope every token of two or more characters is a dictionary word
    and every other token is one character, a dictionary word only when it is
    one of the dictionary's single-character words.
    """
    singles = single_char_words(_lexicon(spark, folder))
    toks = line_tokens(_news(spark, folder), _lexicon(spark, folder), None)

    def is_dict(t):
        return (F.length(t) > 1) | t.isin(singles)

    per_line = toks.select(
        F.aggregate("tokens", F.lit(0).cast("bigint"), lambda acc, t: acc + F.length(t)).alias("chars"),
        F.size(F.filter("tokens", is_dict)).alias("dict_tokens"),
        F.aggregate(F.filter("tokens", is_dict), F.lit(0).cast("bigint"), lambda acc, t: acc + F.length(t)).alias("dict_chars"),
        F.size(F.filter("tokens", lambda t: ~is_dict(t))).alias("single_tokens"))
    totals = per_line.agg(F.coalesce(F.sum("chars"), F.lit(0)).cast("bigint").alias("han_chars"),
                          F.coalesce(F.sum("dict_tokens"), F.lit(0)).cast("bigint").alias("dict_tokens"),
                          F.coalesce(F.sum("dict_chars"), F.lit(0)).cast("bigint").alias("dict_chars"),
                          F.coalesce(F.sum("single_tokens"), F.lit(0)).cast("bigint").alias("single_tokens"))
    return totals.withColumn("coverage", F.when(F.col("han_chars") > 0, F.col("dict_chars") / F.col("han_chars")))


def unknown_runs(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Frequent maximal runs of unknown single characters, candidate new words: run, freq."""
    k = C.check_k(k)
    singles = single_char_words(_lexicon(spark, folder))
    stops = single_char_words(_stops(spark, folder))
    known = sorted(set(singles) | set(stops))
    toks = line_tokens(_news(spark, folder), _lexicon(spark, folder), None)
    # Known tokens become a separator; unknown single characters stay, so the
    # pieces between separators are the maximal runs.
    marked = F.array_join(F.transform("tokens", lambda t: F.when((F.length(t) == 1) & ~t.isin(known), t)
                                      .otherwise(F.lit("|"))), "")
    runs = toks.select(F.explode_outer(F.split(marked, "\\|", -1)).alias("run")).where(F.length("run") >= 2)
    return runs.groupBy("run").agg(F.count("*").alias("freq")).where(F.col("freq") >= k)


# The index ---------------------------------------------------------------------

def word_stock_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences per (word, stock) in titles: word, stock, freq."""
    return I.count_by_stock(_postings(spark, folder))


def word_stock_urls(spark: SparkSession, folder: str) -> DataFrame:
    """URL of every occurrence per (word, stock), sorted: word, stock, urls."""
    return I.collect_urls(_postings(spark, folder))


def headline_index(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The headline index: word, freq, stock, urls in index order.

    Saved as a table in ``<output>/index`` and as text lines in ``<output>/text``.
    """
    output = output or scratch_path(spark, "index")
    inverted_index(_news(spark, folder), _lexicon(spark, folder), _stops(spark, folder),
                   ordered=False).write.mode("overwrite").parquet(f"{output}/index")
    index = I.sort_index(spark.read.parquet(f"{output}/index"))
    T.write_index(index, f"{output}/text")
    return index


def index_in_order(spark: SparkSession, folder: str) -> DataFrame:
    """count_by_stock rows with their URL lists, in index order: word, freq, stock, urls."""
    return I.sort_index(I.build_index(_postings(spark, folder)))


def long_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences per (word, stock, url): word, stock, url, occurrences."""
    return I.postings_long(_postings(spark, folder))


def top_stocks_per_word(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Per word, the stocks using it most, ties kept: word, stock, freq, rank."""
    return C.top_ranked(I.count_by_stock(_postings(spark, folder)), n, by=("word",)).select(
        "word", "stock", "freq", "rank")


def top_words_per_stock(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Per stock, the words it uses most, ties kept: stock, word, freq, rank."""
    return C.top_ranked(I.count_by_stock(_postings(spark, folder)), n, by=("stock",)).select(
        "stock", "word", "freq", "rank")


def largest_index_entries(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The n largest (word, stock) entries, ties kept: word, stock, freq, rank."""
    return (C.top_ranked(I.count_by_stock(_postings(spark, folder)), n)
            .select("word", "stock", "freq", "rank").orderBy("rank", "word", "stock"))


def lookup_words(spark: SparkSession, folder: str, words=("公告", "业绩", "解禁")) -> DataFrame:
    """Index rows of the query words: word, stock, freq, urls."""
    index = inverted_index(_news(spark, folder), _lexicon(spark, folder), _stops(spark, folder), ordered=False)
    return I.index_lookup(index, words)


def search_articles(spark: SparkSession, folder: str, words=("解禁", "减持")) -> DataFrame:
    """Articles whose headline holds every query word for a stock: stock, url, hits."""
    return I.index_and_search(_postings(spark, folder), words)


def word_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Per indexed word: stocks, freq, distinct urls."""
    return I.word_stock_spread(_postings(spark, folder))


def stock_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Per usable stock: records, distinct urls and kept title tokens."""
    recs = title_tokens(_news(spark, folder), _lexicon(spark, folder), _stops(spark, folder), valid_only=True)
    return recs.groupBy("stock").agg(F.count("*").alias("records"),
                                     F.countDistinct("url").alias("urls"),
                                     F.sum(F.size("tokens")).cast("bigint").alias("tokens"))


# Headline analysis ---------------------------------------------------------------

def _titles(spark, folder):
    return record_titles(_news(spark, folder), _lexicon(spark, folder), _stops(spark, folder))


def keywords_of_stocks(spark: SparkSession, folder: str) -> DataFrame:
    """Each stock's headline words, weighed by how few stocks use them: stock, word, freq, score."""
    return V.stock_keywords(word_stock_counts(spark, folder))


def similar_stocks(spark: SparkSession, folder: str, t: float = 0.3) -> DataFrame:
    """Pairs of stocks whose headlines use similar words: stock_a, stock_b, similarity."""
    return V.related_stocks(keywords_of_stocks(spark, folder), t)


def associated_words(spark: SparkSession, folder: str, m: int = 10) -> DataFrame:
    """Words that share at least m headlines: word_a, word_b, records, lift over chance."""
    return V.word_associations(_titles(spark, folder), m)


def bursts_of_words(spark: SparkSession, folder: str, m: int = 10, r: float = 3) -> DataFrame:
    """Days on which a word is far more frequent than in the four weeks before: day, word, freq, expected."""
    return V.word_bursts(word_counts_per_day(spark, folder), m, r)


def headline_search(spark: SparkSession, folder: str, query: str = "公司业绩预告净利润") -> DataFrame:
    """Records whose title holds a word of the query, most relevant first: file, offset, stock, title, url, score."""
    asked = segment(spark.createDataFrame([(query,)], "title string"), "title", _lexicon(spark, folder), stop_words=_stops(spark, folder))
    return search_headlines(_titles(spark, folder).drop("received_at"), asked.first()["tokens"])


MONTHS_OF_2017 = {f"2017-{m:02}": (date(2017, m, 1), date(2017, m, monthrange(2017, m)[1]), None) for m in range(7, 13)}
PHRASES = ("减持报告", "减持计划", "解禁公告", "限售解禁", "获得批复", "新能源汽车")


def _records(spark, folder):
    return split_ingest(_news(spark, folder))[0]


def most_probable_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Titles split into their most probable words by saved counts: file, offset, tokens, log_p."""
    words = dictionary_words(_lexicon(spark, folder))
    saved = C.merge_counts(read_table(spark, folder, "saved_counts"))
    total = saved.agg(F.sum("freq")).first()[0] or 0
    # Only what can be a token is collected: dictionary words, single characters and names in ASCII.
    usable = saved.join(lexicon_clean(_lexicon(spark, folder)).select("word"), "word", "left_semi").unionByName(
        saved.where(F.col("word").rlike(f"^(?:[{HAN_CLASS}]|[A-Za-z0-9]+)$")))
    counts = {row["word"]: int(row["freq"]) for row in usable.select("word", "freq").collect()}
    return _records(spark, folder).select("file", "offset", segment_most_probable("title", words, counts, int(total)).alias("_s")).select(
        "file", "offset", "_s.tokens", "_s.log_p")


def phrase_search(spark: SparkSession, folder: str, phrases=PHRASES, index: str | None = None) -> DataFrame:
    """Headlines that hold all words of a phrase in a row: phrase, file, offset, stock, title, url, hits.

    Builds the index in ``index`` first; ``search_phrases`` alone answers later searches from it.
    """
    index = index or scratch_path(spark, "phrases")
    words = dictionary_words(_lexicon(spark, folder))
    write_phrase_index(segment(_records(spark, folder), "title", words), index)
    asked = segment(spark.createDataFrame([(p,) for p in sorted(set(phrases))], "phrase string"), "phrase", words)
    return search_phrases(spark, index, {row["phrase"]: row["tokens"] for row in asked.collect()})


def named_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Every company that a headline names: file, offset, stock, company, name, mentions."""
    return companies.company_mentions(_records(spark, folder), _saved_stock_list(spark, folder))


def recovered_stocks(spark: SparkSession, folder: str) -> DataFrame:
    """The stocks of headlines set aside for an unusable stock: file, offset, stock, title, url."""
    directory = _saved_stock_list(spark, folder)
    in_use = directory.select(F.explode("spellings").alias("stock")).where(valid_stock("stock"))  # the stocks of all records
    return companies.recover_stocks(_news(spark, folder), directory, in_use)


def confusable_names(spark: SparkSession, folder: str, d: int = 1) -> DataFrame:
    """Company names at most d edits apart: name_a, name_b, distance, records_a, records_b."""
    return companies.similar_company_names(_news(spark, folder), d)


def stock_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Stocks by how much other stocks' headlines name them: stock, score."""
    directory = _saved_stock_list(spark, folder)
    return companies.leading_stocks(companies.company_mentions(_records(spark, folder), directory), directory)


def news_after_halts(spark: SparkSession, folder: str, word: str = "停牌", minutes: int = 60) -> DataFrame:
    """Headlines published within an hour after a trading halt of the same stock: stock, file, offset, next_file, next_offset, seconds."""
    records = segment(R.published_records(_news(spark, folder)), "title", _lexicon(spark, folder), stop_words=_stops(spark, folder))
    return A.followups(records, F.array_contains("tokens", word), minutes)


def shared_articles(spark: SparkSession, folder: str, selections=MONTHS_OF_2017, output: str | None = None) -> DataFrame:
    """Estimated distinct articles of days and stocks, and how many they share: a, b, articles_a, articles_b, both, either, only_a.

    Stores the sketches in ``output``, from which ``article_overlap`` answers any other selection.
    """
    output = output or scratch_path(spark, "articles")
    A.write_article_sketches(_records(spark, folder), output)
    return A.article_overlap(spark, output, selections)


def volume_levels(spark: SparkSession, folder: str) -> DataFrame:
    """News volume by month, stock and site with all totals: level, month, stock, site, records, articles."""
    return A.news_volume_levels(_records(spark, folder))


def stock_list(spark: SparkSession, folder: str) -> DataFrame:
    """Every stock code with its company name and spellings: stock, name, spellings, records."""
    return R.stock_directory(_news(spark, folder))


def _saved_stock_list(spark, folder):
    """The stock list for jobs that read it several times, so that the news is parsed for it once."""
    path = scratch_path(spark, "stock_list")
    stock_list(spark, folder).write.parquet(path)
    return spark.read.parquet(path)


# Reports -----------------------------------------------------------------------

def duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line texts on two or more rows: value, rows, files."""
    return R.duplicate_lines_report(_news(spark, folder))


def redelivered(spark: SparkSession, folder: str) -> DataFrame:
    """Files loaded more than once: file, lines, copies."""
    return R.redelivered_files(_news(spark, folder))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (file, offset): file, offset, received_at, value."""
    return dedup_news_lines(_news(spark, folder)).select("file", "offset", "received_at", "value")


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines the parser rejects, by field count: fields, lines, values."""
    return R.rejected_lines_report(_news(spark, folder))


def invalid_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Stocks that spoil records for the index: stock, reason, records."""
    return R.invalid_key_report(parse_news(_news(spark, folder).select("value")))


def late_news(spark: SparkSession, folder: str, d: int = 3) -> DataFrame:
    """Records that arrived at least d days after their date."""
    recs = parse_news(_news(spark, folder), with_date=True)
    return R.late_news_report(recs, d)


def url_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Indexed URLs that cleaning altered: url, raw_url, records."""
    return R.url_cleaning_report(_news(spark, folder))


# Estimates ---------------------------------------------------------------------

def heavy_hitter_words(spark: SparkSession, folder: str, theta: float = 0.002, epsilon: float = 0.0005) -> DataFrame:
    """Words of at least theta * N occurrences, counts within epsilon * N: word, freq."""
    words = line_words(_news(spark, folder), _lexicon(spark, folder), _stops(spark, folder))
    return S.approx_top_words(words, theta, epsilon)


def distinct_words_per_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct words per stock: stock, distinct_words."""
    return S.approx_distinct_per_group(_postings(spark, folder), "stock", "word")


def frequency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of the per-word counts: p, freq."""
    return S.approx_quantiles(_line_counts(spark, folder), "freq")


# Saved counts ------------------------------------------------------------------

def merged_saved_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Saved counts merged per word: word, freq, runs."""
    return C.merge_counts(read_table(spark, folder, "saved_counts"))


def ranked_saved_counts(spark: SparkSession, folder: str, k: int = 100, output: str | None = None) -> DataFrame:
    """Saved rows with freq of at least k, unmerged, in ranking order, also written as text: word, freq."""
    ranked = C.rank_by_frequency(C.min_frequency(read_table(spark, folder, "saved_counts"), k))
    T.write_word_counts(ranked, output or scratch_path(spark, "saved_ranking"))
    return ranked


def new_frequent_words(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """Ranked words no saved run counted: word, freq."""
    ranked = C.min_frequency(_line_counts(spark, folder), k)
    saved = read_table(spark, folder, "saved_counts").select("word")
    return C.rank_by_frequency(ranked.join(saved, "word", "left_anti"))


def counts_with_saved(spark: SparkSession, folder: str, k: int = 100, output: str | None = None) -> DataFrame:
    """New counts added to saved counts, thresholded and ranked: word, freq.

    The merged totals are saved before the threshold in ``<output>/totals``
    for the next run, and the ranking is written to ``<output>/text``.
    """
    k = C.check_k(k)
    saved = read_table(spark, folder, "saved_counts").select("word", "freq")
    total = C.merge_counts(saved.unionByName(_line_counts(spark, folder))).select("word", "freq")
    root = output or scratch_path(spark, "merged_counts")
    T.save_counts(total, root + "/totals")
    ranked = C.rank_by_frequency(C.min_frequency(T.load_counts(spark, root + "/totals"), k))
    T.write_word_counts(ranked, root + "/text")
    return ranked


def saved_counts_roundtrip(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Save the saved counts for reuse and load them back: word, freq."""
    path = output or scratch_path(spark, "counts")
    T.save_counts(read_table(spark, folder, "saved_counts"), path)
    return T.load_counts(spark, path)


# Index text --------------------------------------------------------------------

def _snapshot(spark, folder):
    return T.parse_index_lines(read_table(spark, folder, "index_snapshot"))


def snapshot_entries(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Accepted index snapshot lines as word, freq, stock, urls; rejected ones go to ``output``."""
    parsed = _snapshot(spark, folder)
    T.quarantined(parsed).write.mode("overwrite").parquet(output or scratch_path(spark, "snapshot_quarantine"))
    return T.accepted(parsed, ["word", "freq", "stock", "urls"])


def snapshot_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected index snapshot lines with the reason: value, reason."""
    return T.quarantined(_snapshot(spark, folder))


def compacted_snapshot(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """One entry per (word, stock) of the snapshot: word, stock, freq, urls.

    Rejected lines are written to a quarantine and the compacted index to a
    table, replacing earlier output; the rows are returned from that table.
    """
    parsed = _snapshot(spark, folder)
    compacted = I.merge_entries(T.accepted(parsed, ["word", "stock", "freq", "urls"]))
    root = output or scratch_path(spark, "compacted_index")
    T.quarantined(parsed).write.mode("overwrite").parquet(root + "/quarantine")
    compacted.write.mode("overwrite").parquet(root + "/index")
    return spark.read.parquet(root + "/index").select("word", "stock", "freq", "urls")


def snapshot_checks(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Five consistency counts of the snapshot: check, rows.

    The rejected lines are written to a quarantine with their text.
    """
    parsed = _snapshot(spark, folder)
    T.quarantined(parsed).write.mode("overwrite").parquet(output or scratch_path(spark, "snapshot_quarantine"))
    ok = F.col("reject").isNull()

    def one(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    line_checks = parsed.agg(
        one(~ok).alias("rejected"),
        one(ok & (F.col("freq") != F.size("urls"))).alias("count_mismatch"),
        one(ok & (F.col("urls") != F.array_sort("urls"))).alias("unsorted_urls"),
        one(ok & (F.size("urls") == 0)).alias("no_urls"))
    stacked = line_checks.select(F.expr(
        "stack(4, 'rejected', coalesce(rejected, 0L), 'count_mismatch', coalesce(count_mismatch, 0L), "
        "'unsorted_urls', coalesce(unsorted_urls, 0L), 'no_urls', coalesce(no_urls, 0L)) as (check, rows)"))
    split = (parsed.where(ok).groupBy("word", "stock").agg(F.count("*").alias("n"))
             .agg(F.sum(F.when(F.col("n") >= 2, 1).otherwise(0)).cast("bigint").alias("rows"))
             .select(F.lit("split_key").alias("check"), F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))
    return stacked.unionByName(split)


def sorted_snapshot(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Accepted snapshot lines, unmerged, in index order: word, freq, stock, urls.

    Rejected lines go to a quarantine and the ordered entries are written as
    index text lines.
    """
    parsed = _snapshot(spark, folder)
    ordered = I.sort_index(T.accepted(parsed, ["word", "freq", "stock", "urls"]))
    root = output or scratch_path(spark, "sorted_snapshot")
    T.quarantined(parsed).write.mode("overwrite").parquet(root + "/quarantine")
    T.write_index(ordered, root + "/text")
    return ordered


def merged_index(spark: SparkSession, folder: str, output: str | None = None, run: str = "news") -> DataFrame:
    """The snapshot index with the postings of the news lines folded in: word, stock, freq, urls.

    ``<output>/index`` keeps one row per word and stock.  Merging the same ``run`` again
    leaves it unchanged.  Snapshot lines that do not parse go to ``<output>/quarantine``.
    """
    output = output or scratch_path(spark, "merged_index")
    parsed = _snapshot(spark, folder)
    T.quarantined(parsed).write.mode("overwrite").parquet(f"{output}/quarantine")
    return add_to_index({"snapshot": T.accepted(parsed, ["word", "stock", "freq", "urls"]),
                         run: I.build_index(_postings(spark, folder))}, f"{output}/index")


# Writers -------------------------------------------------------------------------

def written_word_counts(spark: SparkSession, folder: str, k: int = 100, output: str | None = None) -> DataFrame:
    """Write the ranking as 'freq<TAB>word' text and read the lines back: line."""
    output = output or scratch_path(spark, "word_counts")
    ranked_words(spark, folder, k, output)
    return T.read_lines(spark, f"{output}/text").select(F.col("value").alias("line"))


def written_index(spark: SparkSession, folder: str, style: str = "tab", output: str | None = None) -> DataFrame:
    """Write the index as text lines and read them back: line."""
    path = output or scratch_path(spark, "index_" + style)
    T.write_index(inverted_index(_news(spark, folder), _lexicon(spark, folder), _stops(spark, folder)), path, style=style)
    return T.read_lines(spark, path).select(F.col("value").alias("line"))


def written_index_report_style(spark: SparkSession, folder: str) -> DataFrame:
    """Write the index in the bracket layout 'word， freq， stock，[url0, url1]' and read it back: line."""
    return written_index(spark, folder, style="bracket")


# Ingest -------------------------------------------------------------------------

def ingested_records(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Land news_raw as typed records once each, with a quarantine, and return the records."""
    records, _ = ingest_news(_news(spark, folder), output or scratch_path(spark, "ingest"))
    return records


def ingested_quarantine(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Land news_raw once each and return the quarantined lines: file, offset, value, reason."""
    _, quarantine = ingest_news(_news(spark, folder), output or scratch_path(spark, "ingest"))
    return quarantine
