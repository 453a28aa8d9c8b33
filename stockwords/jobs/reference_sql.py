"""Reference SQL (DuckDB) stating what the jobs of this package return.

Each constant is a complete query over the tables registered as views under
their names (news_raw, lexicon, stop_words, index_snapshot, saved_counts).
The tests run them in DuckDB and compare with the Spark jobs.  The forward
longest-match segmentation is stated relationally: every substring up to the
longest word length that is a dictionary word gives a candidate at its start,
the longest candidate per position wins, and a left-to-right fold over the
positions applies the four rules.
"""

# White space trimmed from dictionary and stop-list entries (Unicode White_Space
# plus U+001C..U+001F), as an RE2 character class.
_WS = r"[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _trim(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"


_DICT = f"""
dict_ok AS (SELECT DISTINCT {_trim('word')} AS w FROM lexicon WHERE {_trim('word')} <> ''),
stops_ok AS (SELECT DISTINCT {_trim('word')} AS w FROM stop_words WHERE {_trim('word')} <> ''),
stop_list AS (SELECT coalesce(list(w), []::VARCHAR[]) AS sl FROM stops_ok)"""

_KEEP_HAN = "regexp_replace(value, '[^一-龥]', '', 'g')"
_CLEAN_LINE = "regexp_replace(replace(value, chr(9), '  '), '[^a-zA-Z0-9一-龥 -/:]', '', 'g')"


def _fields(line: str) -> str:
    parts = f"string_split({line}, '  ')"
    return (f"list_slice({parts}, 1, list_max(list_transform({parts}, "
            f"lambda x, i: CASE WHEN x <> '' THEN i ELSE 0 END)))")


# Records: file, offset, received_at, value, n (field count) and fields f.
_FIELDS = f"""
lines AS (SELECT file, "offset", received_at, value, {_fields(_CLEAN_LINE)} AS f FROM news_raw),
recs AS (SELECT file, "offset", received_at, value, len(f) AS n, f,
                f[1] AS stock, f[-2] AS title, f[-1] AS url FROM lines WHERE len(f) IN (5, 6))"""


def _segment(texts: str, dictionary: str = "dict_ok") -> str:
    """CTEs segmenting ``texts(id, h)`` into ``seg(id, toks)``."""
    return f"""
seg_max AS (SELECT coalesce(max(length(w)), 1) AS ml FROM {dictionary}),
seg_pos AS (SELECT id, h, unnest(range(length(h))) AS i FROM {texts}),
seg_cand AS (SELECT id, i, h, unnest(range(1, least((SELECT ml FROM seg_max), length(h) - i) + 1)) AS l FROM seg_pos),
seg_hit AS (SELECT c.id, c.i, max(c.l) AS dl FROM seg_cand c JOIN {dictionary} d ON d.w = substr(c.h, c.i + 1, c.l) GROUP BY c.id, c.i),
seg_chars AS (SELECT id, i, h, substr(h, i + 1, 1) AS c FROM seg_pos),
seg_cls AS (SELECT id, i, h, c, regexp_full_match(c, '[A-Za-z0-9]') AS an,
                   sum(CASE WHEN regexp_full_match(c, '[A-Za-z0-9]') THEN 0 ELSE 1 END)
                       OVER (PARTITION BY id ORDER BY i ROWS UNBOUNDED PRECEDING) AS g FROM seg_chars),
seg_steps AS (SELECT s.id, s.i, s.h, coalesce(t.dl, 0) AS dl,
                     CASE WHEN s.an THEN max(s.i) OVER (PARTITION BY s.id, s.g) - s.i + 1 ELSE 0 END AS al,
                     CASE WHEN regexp_full_match(s.c, '[一-龥]') THEN 1 ELSE 0 END AS hl
              FROM seg_cls s LEFT JOIN seg_hit t ON s.id = t.id AND s.i = t.i),
seg_walk AS (SELECT id, any_value(h) AS h,
                    list({{'i': i, 'tl': CASE WHEN dl > 0 THEN dl WHEN al > 0 THEN al ELSE hl END}} ORDER BY i) AS st
             FROM seg_steps GROUP BY id),
seg AS (SELECT x.id, coalesce(list_reduce(w.st, lambda acc, e: CASE WHEN e.i < acc.nxt THEN acc ELSE
                 {{'nxt': e.i + greatest(e.tl, 1),
                   'toks': CASE WHEN e.tl > 0 THEN list_append(acc.toks, substr(w.h, e.i + 1, e.tl)) ELSE acc.toks END}} END,
                 {{'nxt': 0, 'toks': []::VARCHAR[]}}).toks, []::VARCHAR[]) AS toks
        FROM {texts} x LEFT JOIN seg_walk w ON x.id = w.id)"""


# Line scope: every news_raw row, keep_han text, stop words removed, one row per token.
_LINE_WORDS = f"""WITH {_DICT},
texts AS (SELECT row_number() OVER () AS id, file, received_at, {_KEEP_HAN} AS h FROM news_raw),
{_segment('texts')},
line_words AS (SELECT x.file, x.received_at, unnest(s.toks) AS word
               FROM texts x JOIN seg s ON x.id = s.id),
words AS (SELECT * FROM line_words WHERE word NOT IN (SELECT w FROM stops_ok))"""

# Title scope: parsed records with their kept tokens (stop words removed) and postings.
_TITLE_TOKENS = f"""WITH {_DICT}, {_FIELDS},
texts AS (SELECT row_number() OVER () AS id, file, "offset", received_at, stock, url, title AS h FROM recs),
{_segment('texts')},
rec_tokens AS (SELECT x.file, x."offset", x.received_at, x.stock, x.url, s.toks AS all_toks,
                      list_filter(s.toks, lambda t: NOT list_contains(l.sl, t)) AS toks
               FROM texts x JOIN seg s ON x.id = s.id, stop_list l),
postings_all AS (SELECT file, "offset", received_at, stock, url, unnest(toks) AS word,
                        unnest(range(len(toks)))::INTEGER AS pos FROM rec_tokens),
postings AS (SELECT * FROM postings_all WHERE stock <> '' AND NOT contains(stock, ',') AND NOT contains(word, ','))"""

KEEP_HAN_SQL = f'SELECT file, "offset", {_KEEP_HAN} AS han FROM news_raw'

NORMALIZED_LINES_SQL = "SELECT file, \"offset\", replace(value, chr(9), '  ') AS line FROM news_raw"

NOISE_STRIPPED_LINES_SQL = f'SELECT file, "offset", {_CLEAN_LINE} AS line FROM news_raw'

NEWS_RECORDS_SQL = f'WITH {_FIELDS.strip()} SELECT file, "offset", stock, title, url FROM recs'

CLEAN_LEXICON_SQL = f"""
SELECT w AS word, coalesce(list_sort(list(DISTINCT tag) FILTER (WHERE tag IS NOT NULL)), []::VARCHAR[]) AS tags
FROM (SELECT {_trim('word')} AS w, tag FROM lexicon) WHERE w <> '' GROUP BY w"""

SEGMENTED_TITLES_SQL = _TITLE_TOKENS + ' SELECT file, "offset", all_toks AS tokens FROM rec_tokens'

TITLES_WITHOUT_STOP_WORDS_SQL = _TITLE_TOKENS + ' SELECT file, "offset", toks AS tokens FROM rec_tokens'

TITLE_TOKEN_POSTINGS_SQL = _TITLE_TOKENS + ' SELECT file, "offset", pos, word, stock, url FROM postings_all'

VALID_KEY_POSTINGS_SQL = _TITLE_TOKENS + ' SELECT file, "offset", pos, word, stock, url FROM postings'

ALL_WORD_COUNTS_SQL = _LINE_WORDS + " SELECT word, count(*) AS freq FROM words GROUP BY word"

WORDS_AT_LEAST_100_SQL = ALL_WORD_COUNTS_SQL + " HAVING count(*) >= 100"

RANKED_WORDS_100_SQL = WORDS_AT_LEAST_100_SQL + " ORDER BY freq DESC, word"

COUNTS_IN_RANKING_ORDER_SQL = _LINE_WORDS + """
SELECT count(*) AS freq, word FROM words GROUP BY word HAVING count(*) >= 100 ORDER BY freq DESC, word"""

TOP_20_WORDS_SQL = _LINE_WORDS + """,
c AS (SELECT word, count(*) AS freq FROM words GROUP BY word),
r AS (SELECT word, freq, (rank() OVER (ORDER BY freq DESC))::INTEGER AS rank FROM c)
SELECT word, freq, rank FROM r WHERE rank <= 20 ORDER BY rank, word"""

WORD_COUNTS_PER_FILE_SQL = _LINE_WORDS + " SELECT file, word, count(*) AS freq FROM words GROUP BY file, word"

WORD_COUNTS_PER_DAY_SQL = _LINE_WORDS + """
SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, word, count(*) AS freq FROM words GROUP BY day, word"""

WORD_LENGTHS_SQL = _LINE_WORDS + """,
c AS (SELECT word, count(*) AS freq FROM words GROUP BY word)
SELECT length(word)::INTEGER AS length, count(*) AS words, sum(freq)::BIGINT AS occurrences FROM c GROUP BY length(word)"""

COUNT_FREQUENCIES_SQL = _LINE_WORDS + """,
c AS (SELECT word, count(*) AS freq FROM words GROUP BY word)
SELECT freq, count(*) AS words FROM c GROUP BY freq"""

STOP_WORD_USAGE_SQL = _LINE_WORDS + """,
h AS (SELECT word, count(*) AS hits FROM line_words WHERE word IN (SELECT w FROM stops_ok) GROUP BY word)
SELECT s.w AS word, coalesce(h.hits, 0)::BIGINT AS hits FROM stops_ok s LEFT JOIN h ON h.word = s.w"""

DICTIONARY_COVERAGE_SQL = _LINE_WORDS + """,
t AS (SELECT word, word IN (SELECT w FROM dict_ok) AS in_dict FROM line_words),
agg AS (SELECT (SELECT coalesce(sum(length(h)), 0) FROM texts)::BIGINT AS han_chars,
               count(*) FILTER (WHERE in_dict)::BIGINT AS dict_tokens,
               coalesce(sum(length(word)) FILTER (WHERE in_dict), 0)::BIGINT AS dict_chars,
               count(*) FILTER (WHERE NOT in_dict)::BIGINT AS single_tokens FROM t)
SELECT han_chars, dict_tokens, dict_chars, single_tokens,
       CASE WHEN han_chars > 0 THEN dict_chars / han_chars END AS coverage FROM agg"""

UNKNOWN_RUNS_20_SQL = f"""WITH {_DICT},
texts AS (SELECT row_number() OVER () AS id, {_KEEP_HAN} AS h FROM news_raw),
{_segment('texts')},
singles AS (SELECT coalesce(list(w), []::VARCHAR[]) AS dl FROM dict_ok WHERE length(w) = 1),
marked AS (SELECT list_transform(s.toks, lambda t: CASE WHEN length(t) = 1 AND NOT list_contains(d.dl, t)
                                                   AND NOT list_contains(l.sl, t) THEN t ELSE '|' END) AS m
           FROM seg s, stop_list l, singles d),
runs AS (SELECT unnest(string_split(array_to_string(m, ''), '|')) AS run FROM marked)
SELECT run, count(*) AS freq FROM runs WHERE length(run) >= 2 GROUP BY run HAVING count(*) >= 20"""

NEW_FREQUENT_WORDS_100_SQL = _LINE_WORDS + """
SELECT word, count(*) AS freq FROM words WHERE word NOT IN (SELECT word FROM saved_counts)
GROUP BY word HAVING count(*) >= 100 ORDER BY freq DESC, word"""

COUNTS_WITH_SAVED_100_SQL = _LINE_WORDS + """,
u AS (SELECT word, 1::BIGINT AS freq FROM words UNION ALL SELECT word, freq FROM saved_counts)
SELECT word, sum(freq)::BIGINT AS freq FROM u GROUP BY word HAVING sum(freq) >= 100 ORDER BY freq DESC, word"""

_DEDUP_LINE_WORDS = _LINE_WORDS.replace("FROM news_raw),", "FROM (SELECT DISTINCT * FROM news_raw)),", 1)

RANKED_WORDS_DEDUPLICATED_100_SQL = _DEDUP_LINE_WORDS + """
SELECT word, count(*) AS freq FROM words GROUP BY word HAVING count(*) >= 100 ORDER BY freq DESC, word"""

RANKED_TITLE_WORDS_100_SQL = f"""WITH {_DICT}, {_FIELDS},
texts AS (SELECT row_number() OVER () AS id, regexp_replace(title, '[^一-龥]', '', 'g') AS h FROM recs),
{_segment('texts')}
SELECT word, count(*) AS freq FROM (SELECT unnest(toks) AS word FROM seg)
WHERE word NOT IN (SELECT w FROM stops_ok) GROUP BY word HAVING count(*) >= 100 ORDER BY freq DESC, word"""

WORD_STOCK_COUNTS_SQL = _TITLE_TOKENS + " SELECT word, stock, count(*) AS freq FROM postings GROUP BY word, stock"

WORD_STOCK_URLS_SQL = _TITLE_TOKENS + " SELECT word, stock, list_sort(list(url)) AS urls FROM postings GROUP BY word, stock"

HEADLINE_INDEX_SQL = _TITLE_TOKENS + """
SELECT word, count(*) AS freq, stock, list_sort(list(url)) AS urls FROM postings GROUP BY word, stock
ORDER BY word DESC, freq DESC, stock"""

LONG_POSTINGS_SQL = _TITLE_TOKENS + """
SELECT word, stock, url, count(*) AS occurrences FROM postings GROUP BY word, stock, url"""

TOP_10_STOCKS_PER_WORD_SQL = _TITLE_TOKENS + """,
c AS (SELECT word, stock, count(*) AS freq FROM postings GROUP BY word, stock),
r AS (SELECT word, stock, freq, (rank() OVER (PARTITION BY word ORDER BY freq DESC))::INTEGER AS rank FROM c)
SELECT word, stock, freq, rank FROM r WHERE rank <= 10"""

TOP_10_WORDS_PER_STOCK_SQL = _TITLE_TOKENS + """,
c AS (SELECT word, stock, count(*) AS freq FROM postings GROUP BY word, stock),
r AS (SELECT stock, word, freq, (rank() OVER (PARTITION BY stock ORDER BY freq DESC))::INTEGER AS rank FROM c)
SELECT stock, word, freq, rank FROM r WHERE rank <= 10"""

LARGEST_100_INDEX_ENTRIES_SQL = _TITLE_TOKENS + """,
c AS (SELECT word, stock, count(*) AS freq FROM postings GROUP BY word, stock),
r AS (SELECT word, stock, freq, (rank() OVER (ORDER BY freq DESC))::INTEGER AS rank FROM c)
SELECT word, stock, freq, rank FROM r WHERE rank <= 100 ORDER BY rank, word, stock"""

LOOKUP_WORDS_SQL = _TITLE_TOKENS + """
SELECT word, stock, count(*) AS freq, list_sort(list(url)) AS urls FROM postings
WHERE word IN ('公告', '业绩', '解禁') GROUP BY word, stock ORDER BY word, freq DESC, stock"""

SEARCH_ARTICLES_SQL = _TITLE_TOKENS + """
SELECT stock, url, count(*) AS hits FROM postings WHERE word IN ('解禁', '减持')
GROUP BY stock, url HAVING count(DISTINCT word) = 2"""

WORD_SPREAD_SQL = _TITLE_TOKENS + """
SELECT word, count(DISTINCT stock) AS stocks, count(*) AS freq, count(DISTINCT url) AS urls FROM postings GROUP BY word"""

STOCK_VOLUME_SQL = _TITLE_TOKENS + """
SELECT stock, count(*) AS records, count(DISTINCT url) AS urls, sum(len(toks))::BIGINT AS tokens
FROM rec_tokens WHERE stock <> '' AND NOT contains(stock, ',') GROUP BY stock"""

DUPLICATE_LINES_SQL = """
SELECT value, count(*) AS rows, count(DISTINCT file) AS files FROM news_raw GROUP BY value HAVING count(*) >= 2"""

REDELIVERED_SQL = """
SELECT file, count(*) AS lines, max(c) AS copies
FROM (SELECT file, "offset", count(*) AS c FROM news_raw GROUP BY file, "offset")
GROUP BY file HAVING max(c) >= 2"""

DEDUPLICATED_LINES_SQL = 'SELECT DISTINCT file, "offset", received_at, value FROM news_raw'

REJECTED_LINES_SQL = f"""WITH {_FIELDS.strip()}
SELECT len(f)::INTEGER AS fields, count(*) AS lines, count(DISTINCT value) AS "values"
FROM lines WHERE len(f) NOT IN (5, 6) GROUP BY len(f)"""

INVALID_KEYS_SQL = f"""WITH {_FIELDS.strip()}
SELECT stock, CASE WHEN stock = '' THEN 'empty' ELSE 'comma' END AS reason, count(*) AS records
FROM recs WHERE stock = '' OR contains(stock, ',') GROUP BY stock"""

LATE_NEWS_3_SQL = f"""WITH {_FIELDS.strip()},
dated AS (SELECT file, "offset", stock, url, received_at, CASE WHEN n = 5 THEN f[2] ELSE f[3] END AS dt FROM recs
          WHERE stock <> '' AND NOT contains(stock, ',')),
parsed AS (SELECT *, CASE WHEN regexp_full_match(dt, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                            OR regexp_full_match(dt, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}')
                            OR regexp_full_match(dt, '[0-9]{{4}}年[0-9]{{1,2}}月[0-9]{{1,2}}日')
                       THEN try_strptime(regexp_extract_all(dt, '[0-9]+')[1] || '-' || lpad(regexp_extract_all(dt, '[0-9]+')[2], 2, '0')
                                         || '-' || lpad(regexp_extract_all(dt, '[0-9]+')[3], 2, '0'), '%Y-%m-%d')::DATE END AS news_date
           FROM dated)
SELECT file, "offset", stock, url, news_date,
       (CAST(timezone('UTC', received_at) AS DATE) - news_date)::INTEGER AS days_late
FROM parsed WHERE news_date IS NOT NULL AND CAST(timezone('UTC', received_at) AS DATE) - news_date >= 3"""

MERGED_SAVED_COUNTS_SQL = "SELECT word, sum(freq)::BIGINT AS freq, count(*) AS runs FROM saved_counts GROUP BY word"

RANKED_SAVED_COUNTS_100_SQL = "SELECT word, freq FROM saved_counts WHERE freq >= 100 ORDER BY freq DESC, word"

SAVED_COUNTS_SQL = "SELECT word, freq FROM saved_counts"

_SNAPSHOT = r"""
sp AS (SELECT value, string_split_regex(value, '\t') AS tabs FROM index_snapshot),
sk AS (SELECT value,
              CASE WHEN len(tabs) >= 2 THEN tabs[1] END AS key,
              CASE WHEN len(tabs) >= 2 THEN array_to_string(tabs[2:], chr(9)) END AS payload FROM sp),
sw AS (SELECT value, key, payload,
              CASE WHEN strpos(key, ' ') > 0 THEN substr(key, 1, strpos(key, ' ') - 1) END AS word,
              CASE WHEN strpos(key, ' ') > 0 THEN substr(key, strpos(key, ' ') + 1) END AS ct,
              CASE WHEN strpos(payload, ',') > 0 THEN substr(payload, 1, strpos(payload, ',') - 1) END AS stock,
              CASE WHEN strpos(payload, ',') > 0 THEN substr(payload, strpos(payload, ',') + 1) END AS ut FROM sk),
sparsed AS (SELECT value, word, stock,
                   CASE WHEN regexp_full_match(ct, '[0-9]{1,19}') THEN TRY_CAST(ct AS BIGINT) END AS freq,
                   list_filter(string_split(ut, ' '), lambda u: u <> '') AS urls, key, payload FROM sw),
sok AS (SELECT *, key IS NOT NULL AND word IS NOT NULL AND word <> '' AND freq IS NOT NULL AND stock IS NOT NULL AS ok
        FROM sparsed),
entries AS (SELECT word, freq, stock, urls FROM sok WHERE ok)"""

SNAPSHOT_ENTRIES_SQL = f"WITH {_SNAPSHOT.strip()} SELECT word, freq, stock, urls FROM entries"

COMPACTED_SNAPSHOT_SQL = f"""WITH {_SNAPSHOT.strip()}
SELECT word, stock, sum(freq)::BIGINT AS freq, list_sort(flatten(list(urls))) AS urls FROM entries GROUP BY word, stock"""

SNAPSHOT_CHECKS_SQL = f"""WITH {_SNAPSHOT.strip()}
SELECT 'rejected' AS "check", count(*) FILTER (WHERE NOT ok) AS rows FROM sok
UNION ALL SELECT 'count_mismatch', count(*) FILTER (WHERE ok AND freq <> len(urls)) FROM sok
UNION ALL SELECT 'unsorted_urls', count(*) FILTER (WHERE ok AND urls <> list_sort(urls)) FROM sok
UNION ALL SELECT 'no_urls', count(*) FILTER (WHERE ok AND len(urls) = 0) FROM sok
UNION ALL SELECT 'split_key', count(*) FROM (SELECT word, stock FROM entries GROUP BY word, stock HAVING count(*) >= 2)"""

SORTED_SNAPSHOT_SQL = f"WITH {_SNAPSHOT.strip()} SELECT word, freq, stock, urls FROM entries ORDER BY word DESC, freq DESC, stock"

MERGED_INDEX_SQL = _TITLE_TOKENS + "," + _SNAPSHOT + """,
u AS (SELECT word, stock, freq, urls FROM entries
      UNION ALL SELECT word, stock, 1::BIGINT, [url] FROM postings)
SELECT word, stock, sum(freq)::BIGINT AS freq, list_sort(flatten(list(urls))) AS urls FROM u GROUP BY word, stock"""

WRITTEN_WORD_COUNTS_100_SQL = _LINE_WORDS + """
SELECT count(*)::VARCHAR || chr(9) || word AS line FROM words GROUP BY word HAVING count(*) >= 100"""

WRITTEN_INDEX_SQL = _TITLE_TOKENS + """
SELECT word || ' ' || count(*)::VARCHAR || chr(9) || stock || ',' ||
       array_to_string(list_transform(list_sort(list(url)), lambda u: u || ' '), '') AS line
FROM postings GROUP BY word, stock"""

WRITTEN_INDEX_REPORT_STYLE_SQL = _TITLE_TOKENS + """
SELECT word || '， ' || count(*)::VARCHAR || '， ' || stock || '，[' || array_to_string(list_sort(list(url)), ', ') || ']' AS line
FROM postings GROUP BY word, stock"""

INGESTED_RECORDS_SQL = f"""WITH
lines AS (SELECT file, "offset", received_at, value, {_fields(_CLEAN_LINE)} AS f FROM (SELECT DISTINCT * FROM news_raw))
SELECT file, "offset", received_at, f[1] AS stock, f[-2] AS title, f[-1] AS url FROM lines
WHERE len(f) IN (5, 6) AND f[1] <> '' AND NOT contains(f[1], ',')"""

INGESTED_QUARANTINE_SQL = f"""WITH
lines AS (SELECT file, "offset", value, {_fields(_CLEAN_LINE)} AS f FROM (SELECT DISTINCT * FROM news_raw))
SELECT file, "offset", value, CASE WHEN len(f) NOT IN (5, 6) THEN 'fields' ELSE 'stock' END AS reason FROM lines
WHERE len(f) NOT IN (5, 6) OR f[1] = '' OR contains(f[1], ',')"""

SNAPSHOT_REJECTS_COUNT_SQL = f"WITH {_SNAPSHOT.strip()} SELECT value FROM sok WHERE NOT ok"

WORD_FIRST_SEEN_SQL = _LINE_WORDS + """
SELECT word, min(CAST(timezone('UTC', received_at) AS DATE)) AS first_day,
       count(DISTINCT CAST(timezone('UTC', received_at) AS DATE)) AS days, count(*) AS freq
FROM words GROUP BY word"""

STOCK_DAILY_VOLUME_SQL = f"""WITH {_FIELDS.strip()}
SELECT stock, CAST(timezone('UTC', received_at) AS DATE) AS day, count(*) AS records, count(DISTINCT url) AS urls
FROM recs WHERE stock <> '' AND NOT contains(stock, ',') GROUP BY stock, day"""

WORD_TREND_BY_STOCK_SQL = _TITLE_TOKENS + """
SELECT stock, CAST(timezone('UTC', received_at) AS DATE) AS day, word, count(*) AS freq
FROM postings GROUP BY stock, day, word"""
