"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL can state.

Each constant is a query over the landed tables registered as views under
their own names. Tests run it next to the Spark job and compare the rows; it
is an independent statement of the same rules, not the way the jobs run.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def _load(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


SILVER_PRICES = _load("silver_prices")


MEMBERS = """
SELECT DISTINCT symbol FROM universe_snapshots
WHERE CAST(ingestion_date AS DATE) = (SELECT max(CAST(ingestion_date AS DATE)) FROM universe_snapshots)
"""

ACTIVE_BARS = f"SELECT * FROM ({SILVER_PRICES}) s WHERE symbol IN ({MEMBERS})"


DISPLAY = """rank, symbol, run_date, ret_1d, z_ret_1d, rvol_60, is_52w_high, is_52w_low,
flag_200d_cross_up, flag_200d_cross_down, event_flag_count, interestingness_score"""


SILVER_UNIVERSE = """
WITH newest AS (SELECT max(CAST(ingestion_date AS DATE)) AS d FROM universe_snapshots),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY symbol ORDER BY CAST(ingestion_date AS DATE) DESC, name DESC NULLS LAST,
                 sector DESC NULLS LAST, subSector DESC NULLS LAST) AS rn
    FROM universe_snapshots
)
SELECT symbol, name AS company_name, sector, subSector AS sub_sector,
       CAST(ingestion_date AS DATE) = (SELECT d FROM newest) AS is_active
FROM ranked WHERE rn = 1
"""


RUN_DATE = "SELECT max(date) AS run_date FROM price_bars"

AVAILABLE_DATES = """
SELECT date, CAST(row_number() OVER (ORDER BY date DESC) AS INTEGER) AS position
FROM (SELECT DISTINCT date FROM price_bars WHERE date IS NOT NULL) d
"""

PRICE_HISTORY = f"""
SELECT date, close, volume FROM ({SILVER_PRICES}) s
WHERE symbol = 'AXMQB' AND date BETWEEN DATE '2024-10-15' AND DATE '2025-10-15'
"""

PRICE_HISTORY_OPEN_ENDED = f"""
SELECT date, close, volume FROM ({SILVER_PRICES}) s
WHERE symbol = 'AXMQB' AND date >= DATE '2024-10-15'
"""


LATEST_UNIVERSE_SNAPSHOT = """
SELECT * FROM universe_snapshots
WHERE CAST(ingestion_date AS DATE) = (SELECT max(CAST(ingestion_date AS DATE)) FROM universe_snapshots)
"""

UNIVERSE_SYMBOLS = f"""
SELECT symbol, CAST(row_number() OVER (ORDER BY symbol COLLATE "binary") AS INTEGER) AS position
FROM ({MEMBERS}) m
"""

UNIVERSE_CHANGES = """
WITH p AS (SELECT DISTINCT CAST(ingestion_date AS DATE) AS day, symbol FROM universe_snapshots),
d AS (SELECT day, lag(day) OVER (ORDER BY day) AS prev FROM (SELECT DISTINCT day FROM p) x)
SELECT d.day AS ingestion_date, p.symbol, 'added' AS change
FROM d JOIN p ON p.day = d.day
WHERE d.prev IS NOT NULL AND NOT EXISTS (SELECT 1 FROM p q WHERE q.day = d.prev AND q.symbol = p.symbol)
UNION ALL
SELECT d.day, p.symbol, 'removed'
FROM d JOIN p ON p.day = d.prev
WHERE NOT EXISTS (SELECT 1 FROM p q WHERE q.day = d.day AND q.symbol = p.symbol)
"""

SILVER_UNIVERSE_LEGACY = """
SELECT symbol, name AS company_name, sector, subSector AS sub_sector, true AS is_active
FROM universe_snapshots
"""

RESTATEMENT_AUDIT = """
WITH one AS (
    SELECT * FROM (
        SELECT symbol, date, CAST(ingestion_date AS DATE) AS landing, open, high, low, close, adj_close,
               volume,
               row_number() OVER (
                   PARTITION BY symbol, date, CAST(ingestion_date AS DATE)
                   ORDER BY volume DESC NULLS LAST, close DESC NULLS LAST, high DESC NULLS LAST,
                            low DESC NULLS LAST, open DESC NULLS LAST, adj_close DESC NULLS LAST) AS rn
        FROM price_bars
    ) t WHERE rn = 1
),
paired AS (
    SELECT *, lag(landing) OVER w AS prev_landing, lag(open) OVER w AS p_open, lag(high) OVER w AS p_high,
           lag(low) OVER w AS p_low, lag(close) OVER w AS p_close, lag(adj_close) OVER w AS p_adj,
           lag(volume) OVER w AS p_volume
    FROM one WINDOW w AS (PARTITION BY symbol, date ORDER BY landing)
)
SELECT symbol, date, prev_landing AS prev_ingestion_date, landing AS ingestion_date,
       p_close AS prev_close, close, p_volume AS prev_volume, volume
FROM paired
WHERE prev_landing IS NOT NULL AND (
    p_open IS DISTINCT FROM open OR p_high IS DISTINCT FROM high OR p_low IS DISTINCT FROM low
    OR p_close IS DISTINCT FROM close OR p_adj IS DISTINCT FROM adj_close
    OR p_volume IS DISTINCT FROM volume)
"""

NEWS_LATEST_FETCH = """
WITH latest AS (
    SELECT symbol, arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id FROM news_articles GROUP BY symbol
)
SELECT DISTINCT n.symbol, n.pos, n.fetch_id, n.fetched_at, n.title, n.text, n.url, n.publishedDate,
       n.published_at, n.site, n.source
FROM news_articles n JOIN latest l ON n.symbol = l.symbol AND n.fetch_id = l.fetch_id
WHERE n.pos < 50
"""

ARTICLE_SENTIMENT = """
WITH a AS (
    SELECT DISTINCT fetch_id, pos, symbol,
           lower(coalesce(title, '') || ' ' || coalesce(text, '')) AS content
    FROM news_articles
)
SELECT fetch_id, pos, symbol,
       CAST((SELECT coalesce(sum(CASE WHEN contains(a.content, x.phrase) THEN x.polarity ELSE 0 END), 0)
             FROM sentiment_lexicon x) AS INTEGER) AS sentiment
FROM a
"""

SYMBOL_NEWS_TALLY = f"""
WITH latest AS ({NEWS_LATEST_FETCH}),
s AS (
    SELECT l.symbol, l.fetch_id, l.pos,
           (SELECT coalesce(sum(CASE WHEN contains(lower(coalesce(l.title, '') || ' ' || coalesce(l.text, '')),
                                                  x.phrase) THEN x.polarity ELSE 0 END), 0)
            FROM sentiment_lexicon x) AS sentiment
    FROM latest l
)
SELECT symbol, count(*) FILTER (WHERE sentiment > 0) AS n_positive,
       count(*) FILTER (WHERE sentiment < 0) AS n_negative,
       count(*) FILTER (WHERE sentiment = 0) AS n_neutral, count(*) AS n_articles
FROM s GROUP BY symbol
"""

NEWS_DEDUP = """
SELECT symbol, title, text, url, publishedDate, published_at, site, source, image,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       count(DISTINCT fetch_id) AS n_fetches
FROM news_articles
GROUP BY ALL
"""

NEWS_ARTICLE_FIELDS = """
SELECT DISTINCT fetch_id, pos, symbol, coalesce(title, '') AS title, coalesce(text, '') AS text,
       coalesce(nullif(publishedDate, ''), nullif(published_at, '')) AS published,
       coalesce(nullif(site, ''), nullif(source, '')) AS publisher
FROM news_articles
"""

BY_QUERY = {
    "silver_price_build": SILVER_PRICES,
    "active_bars": ACTIVE_BARS,
    "silver_universe_build": SILVER_UNIVERSE,
    "silver_universe_legacy": SILVER_UNIVERSE_LEGACY,
    "run_date_resolve": RUN_DATE,
    "available_dates": AVAILABLE_DATES,
    "price_history": PRICE_HISTORY,
    "price_history_open_ended": PRICE_HISTORY_OPEN_ENDED,
    "latest_universe_snapshot": LATEST_UNIVERSE_SNAPSHOT,
    "universe_symbols": UNIVERSE_SYMBOLS,
    "universe_changes": UNIVERSE_CHANGES,
    "restatement_audit": RESTATEMENT_AUDIT,
    "news_latest_fetch": NEWS_LATEST_FETCH,
    "news_article_fields": NEWS_ARTICLE_FIELDS,
    "article_sentiment": ARTICLE_SENTIMENT,
    "symbol_news_tally": SYMBOL_NEWS_TALLY,
    "news_dedup": NEWS_DEDUP,
}

# ---- news text ---------------------------------------------------------------------

PUBLISHED = "coalesce(nullif(publishedDate, ''), nullif(published_at, ''))"


def published_ts(col: str) -> str:
    """Lenient publication-time parse in DuckDB: ISO date-time, bare ISO date, RFC 1123."""
    return f"""CASE
        WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?(Z|[+-]\\d{{2}}:\\d{{2}})?')
            THEN CAST(try_cast({col} AS TIMESTAMPTZ) AS TIMESTAMP)
        WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN CAST(try_cast({col} AS DATE) AS TIMESTAMP)
        WHEN regexp_full_match({col}, '[A-Z][a-z]{{2}}, \\d{{1,2}} [A-Z][a-z]{{2}} \\d{{4}} \\d{{2}}:\\d{{2}}:\\d{{2}} (GMT|UTC)')
            THEN try_strptime(regexp_replace({col}, ' (GMT|UTC)$', ''), '%a, %d %b %Y %H:%M:%S')
    END"""


def sentiment_of(title: str, text: str) -> str:
    return f"""(SELECT CAST(coalesce(sum(CASE WHEN contains(lower(coalesce({title}, '') || ' ' || coalesce({text}, '')),
                                   x.phrase) THEN x.polarity ELSE 0 END), 0) AS INTEGER)
            FROM sentiment_lexicon x)"""


PUBLICATION_TIME_PARSE = f"""
SELECT fetch_id, pos, published, {published_ts('published')} AS published_ts
FROM (SELECT DISTINCT fetch_id, pos, {PUBLISHED} AS published FROM news_articles) a
"""

SCORED_LATEST = f"""
SELECT l.*, {sentiment_of('l.title', 'l.text')} AS sentiment,
       {published_ts(f"coalesce(nullif(l.publishedDate, ''), nullif(l.published_at, ''))")} AS published_ts
FROM ({NEWS_LATEST_FETCH}) l
"""

NOTABLE_HEADLINES = f"""
SELECT symbol, position, pos, title FROM (
    SELECT symbol, pos, title, CAST(row_number() OVER (
        PARTITION BY symbol ORDER BY published_ts DESC NULLS LAST, abs(sentiment) DESC, pos) AS INTEGER) AS position
    FROM ({SCORED_LATEST}) s
) t WHERE position <= 3 AND title IS NOT NULL AND title <> ''
"""

# Trailing white space (Unicode White_Space), dots, hyphens, en and em dashes.
TRAILING_MARKS = "'[\\s\\p{Z}\\x{85}.\\-\\x{2013}\\x{2014}]+$'"

HEADLINE_THEMES = f"""
SELECT symbol, string_agg(regexp_replace(title, {TRAILING_MARKS}, ''), '; ' ORDER BY position) AS themes
FROM ({NOTABLE_HEADLINES}) h GROUP BY symbol
"""

SCORED_TALLY = f"""
SELECT symbol, count(*) FILTER (WHERE sentiment > 0) AS n_positive,
       count(*) FILTER (WHERE sentiment < 0) AS n_negative,
       count(*) FILTER (WHERE sentiment = 0) AS n_neutral, count(*) AS n_articles
FROM ({SCORED_LATEST}) s GROUP BY symbol
"""

SKEW = """CASE WHEN coalesce(t.n_articles, 0) = 0 THEN 'none'
     WHEN t.n_positive > t.n_negative THEN 'positive'
     WHEN t.n_negative > t.n_positive THEN 'negative' ELSE 'mixed' END"""

SYMBOL_NEWS_SKEW = f"""
SELECT m.symbol, {SKEW} AS skew, coalesce(t.n_articles, 0) AS n_articles
FROM ({MEMBERS}) m LEFT JOIN ({SCORED_TALLY}) t USING (symbol)
"""

NEWS_SENTENCE = f"""
SELECT m.symbol,
       CASE WHEN coalesce(t.n_articles, 0) = 0 THEN 'No recent headlines were available in the last few days.'
            ELSE 'News flow over the last few days was **' || {SKEW} || '** (' || t.n_positive || ' positive, '
                 || t.n_negative || ' negative, ' || t.n_neutral || ' neutral headline'
                 || CASE WHEN t.n_articles = 1 THEN '' ELSE 's' END || ').'
                 || coalesce(' Notable themes include: ' || h.themes || '.', '')
       END AS news_sentence
FROM ({MEMBERS}) m LEFT JOIN ({SCORED_TALLY}) t USING (symbol) LEFT JOIN ({HEADLINE_THEMES}) h USING (symbol)
"""

DAILY_NEWS_SENTIMENT = f"""
WITH a AS (
    SELECT DISTINCT symbol, title, text, url, publishedDate, published_at, site, source FROM news_articles
),
s AS (
    SELECT symbol, {sentiment_of('title', 'text')} AS sentiment,
           CAST({published_ts(PUBLISHED)} AS DATE) AS pub_date
    FROM a
)
SELECT symbol, pub_date, count(*) AS n_articles, count(*) FILTER (WHERE sentiment > 0) AS n_positive,
       count(*) FILTER (WHERE sentiment < 0) AS n_negative, CAST(sum(sentiment) AS BIGINT) AS sum_sentiment
FROM s WHERE pub_date IS NOT NULL GROUP BY symbol, pub_date
"""

LINE_BREAKS = "'\\r\\n|[\\n\\r\\x0b\\x0c\\x1c\\x1d\\x1e\\x{85}\\x{2028}\\x{2029}]'"


def _cut(col: str, n: int) -> str:
    return f"CASE WHEN length({col}) > {n} THEN substring({col}, 1, {n}) || '…' ELSE {col} END"


ARTICLE_SNIPPETS = f"""
WITH s AS (
    SELECT symbol, pos, {_cut('text', 400)} AS snippet_400, {_cut('text', 1000)} AS snippet_1000
    FROM ({NEWS_LATEST_FETCH}) l WHERE text IS NOT NULL AND text <> ''
),
parts AS (SELECT *, regexp_split_to_array(snippet_1000, {LINE_BREAKS}) AS p FROM s)
SELECT symbol, pos, snippet_400, snippet_1000,
       array_to_string(list_transform(
           CASE WHEN p[-1] = '' THEN p[1:len(p) - 1] ELSE p END, lambda x: '    ' || x), chr(10)) AS export_snippet
FROM parts
"""

# ---- raw price responses --------------------------------------------------------------

SHAPED_PAYLOADS = """
SELECT *,
    CASE WHEN body IS NULL OR NOT coalesce(json_valid(body), false) THEN 'invalid'
         WHEN json_type(body) = 'ARRAY' THEN 'list'
         WHEN json_type(body) = 'OBJECT'
              AND (json_type(body, '$.historical') IS NULL OR json_type(body, '$.historical') = 'ARRAY')
              THEN 'envelope'
         ELSE 'other' END AS shape
FROM price_payloads
"""

PAYLOAD_SHAPE_NORMALIZE = f"""
SELECT symbol, requested_at, shape,
       CAST(CASE WHEN shape = 'list' THEN json_array_length(body)
                 WHEN shape = 'envelope' THEN coalesce(json_array_length(body, '$.historical'), 0) END
            AS INTEGER) AS n_bars
FROM ({SHAPED_PAYLOADS}) p
"""

PAYLOAD_BARS = f"""
SELECT p.symbol, p.requested_at, p.status, p.shape, b.pos, b.bar
FROM ({SHAPED_PAYLOADS}) p,
LATERAL (
    SELECT CAST(i - 1 AS INTEGER) AS pos,
           (CASE WHEN p.shape = 'list' THEN p.body::JSON ELSE json_extract(p.body, '$.historical') END)
               -> ('$[' || (i - 1) || ']') AS bar
    FROM range(1, CAST(coalesce(CASE WHEN p.shape = 'list' THEN json_array_length(p.body)
                                WHEN p.shape = 'envelope' THEN json_array_length(p.body, '$.historical') END, 0)
                       AS BIGINT) + 1) r(i)
) b
WHERE p.shape IN ('list', 'envelope')
"""

ISO_DAY = "'\\d{4}-\\d{2}-\\d{2}([ T]\\d{2}:\\d{2}(:\\d{2}(\\.\\d+)?)?(Z|[+-]\\d{2}:?\\d{2})?)?'"


def bar_date(bar: str) -> str:
    text = f"json_extract_string({bar}, '$.date')"
    return f"CASE WHEN regexp_full_match({text}, {ISO_DAY}) THEN try_cast(substring({text}, 1, 10) AS DATE) END"


BAR_CHECKS = f"""
SELECT symbol, requested_at, count(*) AS n,
       bool_and(json_type(bar) = 'OBJECT') AS all_objects,
       bool_or(json_exists(bar, '$.date')) AS k_date, bool_or(json_exists(bar, '$.open')) AS k_open,
       bool_or(json_exists(bar, '$.high')) AS k_high, bool_or(json_exists(bar, '$.low')) AS k_low,
       bool_or(json_exists(bar, '$.close')) AS k_close, bool_or(json_exists(bar, '$.volume')) AS k_volume,
       bool_or(json_exists(bar, '$.adj_close')) AS k_adj_close, bool_or(json_exists(bar, '$.adjClose')) AS k_adjClose,
       bool_and({bar_date('bar')} IS NOT NULL) AS all_dates
FROM ({PAYLOAD_BARS}) b GROUP BY symbol, requested_at
"""

PAYLOAD_VALIDATION_FLAGS = f"""
SELECT p.symbol, p.requested_at,
       p.status = 200 AND p.shape IN ('list', 'envelope') AND coalesce(c.n, 0) >= 1 AND c.all_objects
       AND c.k_date AND c.k_open AND c.k_high AND c.k_low AND c.k_close AND c.k_volume AND c.all_dates
           AS accepted
FROM ({SHAPED_PAYLOADS}) p LEFT JOIN ({BAR_CHECKS}) c USING (symbol, requested_at)
"""


BY_QUERY.update({
    "publication_time_parse": PUBLICATION_TIME_PARSE,
    "notable_headlines": NOTABLE_HEADLINES,
    "headline_themes": HEADLINE_THEMES,
    "symbol_news_skew": SYMBOL_NEWS_SKEW,
    "news_sentence": NEWS_SENTENCE,
    "daily_news_sentiment": DAILY_NEWS_SENTIMENT,
    "article_snippets": ARTICLE_SNIPPETS,
    "payload_shape_normalize": PAYLOAD_SHAPE_NORMALIZE,
})


def _num(bar: str, key: str, kind: str = "DOUBLE") -> str:
    return f"try_cast(json_extract_string({bar}, '$.{key}') AS {kind})"


NEWEST_RUN = """
SELECT d, max(run_started_at) AS r FROM price_payloads,
       (SELECT max(CAST(ingestion_date AS DATE)) AS d FROM price_payloads) n
WHERE CAST(ingestion_date AS DATE) = n.d GROUP BY d
"""

CHOSEN_RESPONSES = f"""
SELECT p.symbol, max(p.requested_at) AS requested_at
FROM price_payloads p JOIN ({NEWEST_RUN}) n
  ON CAST(p.ingestion_date AS DATE) = n.d AND p.run_started_at = n.r
WHERE p.symbol IN ({MEMBERS})
GROUP BY p.symbol
"""

ACCEPTED_CHOSEN = f"""
SELECT c.symbol, c.requested_at FROM ({CHOSEN_RESPONSES}) c
JOIN ({PAYLOAD_VALIDATION_FLAGS}) v USING (symbol, requested_at) WHERE v.accepted
"""


UNIVERSE_PAYLOAD_MISMATCH = f"""
WITH requested AS (
    SELECT DISTINCT p.symbol FROM price_payloads p JOIN ({NEWEST_RUN}) n
      ON CAST(p.ingestion_date AS DATE) = n.d AND p.run_started_at = n.r
)
SELECT symbol, 'no_response' AS kind FROM ({MEMBERS}) m WHERE symbol NOT IN (SELECT symbol FROM requested)
UNION ALL
SELECT symbol, 'not_in_universe' FROM requested WHERE symbol NOT IN ({MEMBERS})
"""

UNIVERSE_INGEST = """
SELECT symbol, name, sector, subSector, headQuarter, dateFirstAdded, cik, founded,
       CAST(ingestion_date AS DATE) AS ingestion_date
FROM universe_snapshots
WHERE CAST(ingestion_date AS DATE) = (SELECT max(CAST(ingestion_date AS DATE)) FROM universe_snapshots)
"""

BY_QUERY.update({
    "universe_payload_mismatch": UNIVERSE_PAYLOAD_MISMATCH,
    "universe_ingest": UNIVERSE_INGEST,
})


FLAG_LIST = """list_filter([
    CASE WHEN coalesce(is_52w_high, false) THEN 'reached a new 52-week high' END,
    CASE WHEN coalesce(is_52w_low, false) THEN 'hit a new 52-week low' END,
    CASE WHEN coalesce(flag_200d_cross_up, false) THEN 'crossed up through its 200-day moving average' END,
    CASE WHEN coalesce(flag_200d_cross_down, false) THEN 'crossed down through its 200-day moving average' END
], lambda x: x IS NOT NULL)"""


def _clause(flags: str) -> str:
    return f"CASE WHEN len({flags}) = 0 THEN '' ELSE ' and ' || array_to_string({flags}, '; ') END"


def _bullets(flags: str) -> str:
    return (f"array_to_string(list_transform({flags}, lambda p: '- ' || upper(p[1]) || p[2:]), chr(10))")


def half_up(x: str, digits: int) -> str:
    """x to ``digits`` decimals, half up on its shortest decimal text, the sign kept."""
    rounded = f"CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 18)), {digits}) AS DECIMAL(38, {digits}))"
    text = f"CAST({rounded} AS VARCHAR)"
    return f"(CASE WHEN {x} < 0 AND NOT starts_with({text}, '-') THEN '-' || {text} ELSE {text} END)"


def _pct(x: str) -> str:
    v = f"({x} * 100.0)"
    return (f"CASE WHEN {x} IS NULL THEN 'n/a' ELSE "
            f"(CASE WHEN starts_with({half_up(v, 2)}, '-') THEN '' ELSE '+' END) || {half_up(v, 2)} || '%' END")


def _fixed(x: str, digits: int) -> str:
    return f"CASE WHEN {x} IS NULL THEN 'n/a' ELSE {half_up(x, digits)} END"


ARTICLE_CARDS = f"""
WITH a AS (
    SELECT symbol, pos, CASE WHEN title IS NULL OR title = '' THEN 'Untitled' ELSE title END AS t, url, text,
           {PUBLISHED} AS published, coalesce(nullif(site, ''), nullif(source, '')) AS publisher
    FROM ({NEWS_LATEST_FETCH}) l
)
SELECT symbol, pos,
       CASE WHEN url IS NULL OR url = '' THEN '**' || t || '**' ELSE '**[' || t || '](' || url || ')**' END AS title_md,
       concat_ws(' · ', published, publisher) AS meta,
       CASE WHEN text IS NULL OR text = '' THEN '' ELSE {_cut('text', 400)} END AS snippet
FROM a
"""

BY_QUERY.update({
    "article_cards": ARTICLE_CARDS,
})


ARTICLE_BLOCKS = f"""
WITH a AS (
    SELECT l.symbol, l.pos,
           CASE WHEN l.title IS NULL OR l.title = '' THEN 'Untitled' ELSE l.title END AS t,
           coalesce(nullif(l.publishedDate, ''), nullif(l.published_at, '')) AS published,
           coalesce(nullif(l.site, ''), nullif(l.source, '')) AS publisher, l.url, l.text, s.export_snippet
    FROM ({NEWS_LATEST_FETCH}) l LEFT JOIN ({ARTICLE_SNIPPETS}) s USING (symbol, pos)
),
b AS (
    SELECT symbol, pos, concat_ws(chr(10),
        '  Title    : ' || t,
        CASE WHEN publisher IS NOT NULL THEN '  Source   : ' || publisher END,
        CASE WHEN published IS NOT NULL THEN '  Published: ' || published END,
        CASE WHEN url IS NOT NULL AND url <> '' THEN '  URL      : ' || url END,
        CASE WHEN text IS NOT NULL AND text <> '' THEN '  Snippet  :' || chr(10) || export_snippet END,
        '') AS body,
        row_number() OVER (PARTITION BY symbol ORDER BY pos) AS i
    FROM a
)
SELECT symbol, CAST(count(*) AS INTEGER) AS n_articles,
       string_agg('Article ' || i || ':' || chr(10) || body, chr(10) ORDER BY pos) AS blocks
FROM b GROUP BY symbol
"""

BY_QUERY.update({
    "article_blocks": ARTICLE_BLOCKS,
})
