"""SQL statements of what the jobs return, over the stored tables registered as views under their names.

They are written for DuckDB as independent statements of each result and are
compared with the Spark jobs in the tests. Indicator recurrences (EMA, MACD,
RSI) have no statement here; they are tested against a direct per-row
computation instead. Exact decimal means are rounded half away from zero
with integer arithmetic, since DuckDB divides decimals in DOUBLE.
"""

from __future__ import annotations

AS_OF_PRICES = "(SELECT max(price_date) FROM daily_bars)"
AS_OF_INDICATORS = "(SELECT max(indicator_date) FROM indicator_values)"
AS_OF_RUNS = "(SELECT max(CAST(start_time AS DATE)) FROM etl_runs)"


def _round_ratio(num: str, den: str, places: int) -> str:
    """round(num / den, places) half away from zero, for integer-valued SQL expressions, as DECIMAL(38, places)."""
    n = f"(CAST({num} AS HUGEINT) * {10 ** places})"
    d = f"CAST({den} AS HUGEINT)"
    q = f"(sign({n}) * ((2 * abs({n}) + {d}) // (2 * {d})))"
    if places == 0:
        return f"(CASE WHEN {d} <> 0 THEN CAST({q} AS DECIMAL(38,0)) END)"
    return (f"(CASE WHEN {d} <> 0 THEN CAST({q} AS DECIMAL(38,0)) * CAST('{10 ** -places:.{places}f}' AS "
            f"DECIMAL(18,{places})) END)")


def _round_mean(col: str, scale: int, places: int) -> str:
    """Exact mean of a DECIMAL(_, scale) or integer column rounded to ``places``."""
    unscaled = f"sum({col}) * {10 ** scale}" if scale else f"sum({col})"
    den = f"count({col}) * {10 ** scale}" if scale else f"count({col})"
    return _round_ratio(unscaled, den, places)


def _exact_mean_double(col: str, scale: int) -> str:
    """The mean as the correctly rounded double: one division of exact integers."""
    return (f"CAST(CAST(sum({col}) * {10 ** scale} AS HUGEINT) AS DOUBLE) / "
            f"CAST(count({col}) * {10 ** scale} AS DOUBLE)")


R4 = "(floor(({x}) * 10000.0 + 0.5) / 10000.0)"


def _r4(x: str) -> str:
    return R4.format(x=x)


VALID_BAR = """(
    coalesce(regexp_full_match(symbol, '[A-Z]{1,5}'), false)
    AND coalesce(open_price, 0) > 0 AND coalesce(high_price, 0) > 0 AND coalesce(low_price, 0) > 0
    AND coalesce(close_price, 0) > 0
    AND coalesce(high_price, 0) >= coalesce(low_price, 0) AND coalesce(high_price, 0) >= coalesce(open_price, 0)
    AND coalesce(high_price, 0) >= coalesce(close_price, 0) AND coalesce(low_price, 0) <= coalesce(open_price, 0)
    AND coalesce(low_price, 0) <= coalesce(close_price, 0)
    AND coalesce(volume, 0) >= 0
    AND coalesce(regexp_full_match(price_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false)
    AND try_strptime(price_date, '%Y-%m-%d') IS NOT NULL
    AND coalesce(close_price > 0, false))"""

REJECT_MESSAGE = """concat(
    CASE WHEN NOT coalesce(regexp_full_match(symbol, '[A-Z]{1,5}'), false) THEN 'Invalid symbol format; ' ELSE '' END,
    CASE WHEN NOT (coalesce(open_price, 0) > 0 AND coalesce(high_price, 0) > 0 AND coalesce(low_price, 0) > 0
                   AND coalesce(close_price, 0) > 0) THEN 'Negative/zero prices; ' ELSE '' END,
    CASE WHEN NOT (coalesce(high_price, 0) >= coalesce(low_price, 0) AND coalesce(high_price, 0) >= coalesce(open_price, 0)
                   AND coalesce(high_price, 0) >= coalesce(close_price, 0)
                   AND coalesce(low_price, 0) <= coalesce(open_price, 0)
                   AND coalesce(low_price, 0) <= coalesce(close_price, 0)) THEN 'Invalid OHLC relationship; ' ELSE '' END,
    CASE WHEN NOT coalesce(volume, 0) >= 0 THEN 'Invalid volume; ' ELSE '' END,
    CASE WHEN NOT (coalesce(regexp_full_match(price_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false)
                   AND try_strptime(price_date, '%Y-%m-%d') IS NOT NULL) THEN 'Invalid date format; ' ELSE '' END,
    CASE WHEN NOT coalesce(close_price > 0, false) THEN 'Invalid price format; ' ELSE '' END)"""

CLEAN_BARS = f"""
WITH kept AS (
    SELECT * FROM raw_bars WHERE {VALID_BAR}
    QUALIFY row_number() OVER (PARTITION BY stock_id, price_date
        ORDER BY extraction_timestamp, close_price, open_price, high_price, low_price, volume NULLS FIRST, symbol) = 1
), typed AS (
    SELECT stock_id, symbol, CAST(price_date AS DATE) AS price_date, CAST(open_price AS DOUBLE) AS o,
           CAST(high_price AS DOUBLE) AS h, CAST(low_price AS DOUBLE) AS l, CAST(close_price AS DOUBLE) AS c,
           volume, extraction_timestamp
    FROM kept
), lagged AS (
    SELECT *, lag(c) OVER (PARTITION BY stock_id ORDER BY price_date) AS prev FROM typed
)
SELECT stock_id, symbol, price_date, o AS open_price, h AS high_price, l AS low_price, c AS close_price, volume,
       {_r4('c - o')} AS price_change, {_r4('(c - o) / o * 100')} AS price_change_pct,
       coalesce(CASE WHEN prev > 0 THEN {_r4('(c - prev) / prev * 100')} END, 0.0) AS daily_return,
       extraction_timestamp
FROM lagged"""

SERIES = """
WITH s AS (
    SELECT stock_id, price_date, CAST(close_price AS DOUBLE) AS close_price FROM (
        SELECT *, row_number() OVER (PARTITION BY stock_id, price_date ORDER BY price_id) AS rn FROM daily_bars)
    WHERE rn = 1
), w AS (
    SELECT *, row_number() OVER (PARTITION BY stock_id ORDER BY price_date) AS bar,
           list(close_price) OVER (PARTITION BY stock_id ORDER BY price_date
                                   ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) AS l
    FROM s
)"""


def _sma(n: int) -> str:
    return f"CASE WHEN bar >= {n} THEN {_r4(f'list_reduce(l[-{n}:], lambda a, b: a + b) / {n}')} END"


BB_MEAN = "(list_reduce(l[-20:], lambda a, b: a + b) / 20)"
BB_SD = f"sqrt(list_reduce(list_transform(l[-20:], lambda x: (x - {BB_MEAN}) * (x - {BB_MEAN})), lambda a, b: a + b) / 20)"

LATEST_RSI = """
WITH r AS (
    SELECT stock_id, indicator_value AS rsi, indicator_date FROM (
        SELECT *, row_number() OVER (PARTITION BY stock_id ORDER BY indicator_date DESC, indicator_id DESC) AS rn
        FROM indicator_values WHERE lower(indicator_type) = 'rsi')
    WHERE rn = 1
)"""

STOCK_COMPARISON = f"""
{LATEST_RSI}, newest AS (
    SELECT stock_id, max(price_date) AS price_date FROM daily_bars GROUP BY stock_id
)
SELECT DISTINCT l.symbol, l.company_name, b.close_price, b.open_price, b.high_price, b.low_price, b.volume,
       b.price_change_pct, b.daily_return, r.rsi AS rsi_value, b.price_date
FROM listings l
JOIN daily_bars b ON b.stock_id = l.stock_id
JOIN newest n ON n.stock_id = b.stock_id AND n.price_date = b.price_date
LEFT JOIN r ON r.stock_id = l.stock_id
WHERE l.is_active"""


def _fixed(col: str, places: int) -> str:
    return f"coalesce(CAST(round(CAST({col} AS DECIMAL(38,10)), {places}) AS DECIMAL(38,{places}))::VARCHAR, 'N/A')"


DISPLAY_FIELDS = f"""symbol, company_name AS company, {_fixed('close_price', 2)} AS price,
       {_fixed('open_price', 2)} AS open, {_fixed('high_price', 2)} AS high, {_fixed('low_price', 2)} AS low,
       {_fixed('price_change_pct', 2)} AS change, {_fixed('daily_return', 2)} AS daily_return,
       {_fixed('rsi_value', 1)} AS rsi, coalesce(format('{{:,}}', volume), 'N/A') AS volume,
       strftime(price_date, '%d/%m/%Y') AS display_date,
       CASE WHEN price_change_pct >= 0 THEN 'up' WHEN price_change_pct < 0 THEN 'down' END AS change_direction"""

FORMATTED = f"""
SELECT {DISPLAY_FIELDS}
FROM ({STOCK_COMPARISON}) c"""

SEARCH_FIELDS = ["symbol", "company", "price", "open", "high", "low", "change", "daily_return", "rsi", "volume",
                 "display_date", "change_direction"]


def _search(text: str, sort_col: str, descending: bool) -> str:
    """Rows whose display fields contain ``text`` ignoring case, numbered in the typed sort order."""
    match = " OR ".join(f"contains(lower({c}), lower('{text}'))" for c in SEARCH_FIELDS)
    direction = "DESC" if descending else "ASC"
    return f"""
WITH f AS (
    SELECT close_price, price_change_pct, rsi_value, open_price, high_price, low_price, company_name,
           price_date, volume AS volume_value, {DISPLAY_FIELDS}
    FROM ({STOCK_COMPARISON}) c
)
SELECT CAST(row_number() OVER (ORDER BY {sort_col} {direction} NULLS LAST, symbol, price_date, close_price,
                                         volume_value) AS INTEGER) AS position,
       {", ".join(SEARCH_FIELDS)}
FROM f WHERE {match}
ORDER BY position"""


PRICE_RULES = [
    ("chk_positive_prices", "open_price > 0 AND high_price > 0 AND low_price > 0 AND close_price > 0"),
    ("chk_high_low", "high_price >= low_price"),
    ("chk_high_is_highest", "high_price >= open_price AND high_price >= close_price"),
    ("chk_low_is_lowest", "low_price <= open_price AND low_price <= close_price"),
    ("chk_positive_volume", "volume >= 0"),
]


def _violations() -> str:
    parts = [f"SELECT 'daily_bars' AS table_name, price_id AS row_id, '{name}' AS constraint_name FROM daily_bars "
             f"WHERE NOT coalesce(({cond}), true)" for name, cond in PRICE_RULES]
    parts.append("SELECT 'etl_runs', execution_id, 'chk_execution_duration' FROM etl_runs "
                 "WHERE NOT coalesce((duration_seconds IS NULL OR duration_seconds >= 0), true)")
    return "\nUNION ALL\n".join(parts)


KEYS = [
    ("listings", ["stock_id"]), ("listings", ["symbol"]),
    ("daily_bars", ["price_id"]), ("daily_bars", ["stock_id", "price_date"]),
    ("indicator_values", ["indicator_id"]),
    ("indicator_values", ["stock_id", "indicator_date", "indicator_type", "time_period", "series_type"]),
    ("fundamentals", ["overview_id"]), ("fundamentals", ["stock_id", "overview_date"]),
    ("etl_runs", ["execution_id"]), ("quality_checks", ["quality_id"]),
]


def _key_violations() -> str:
    parts = []
    for i, (table, key) in enumerate(KEYS):
        cols = ", ".join(key)
        not_null = " AND ".join(f"{c} IS NOT NULL" for c in key)
        parts.append(f"SELECT {i} AS ord, '{table}' AS table_name, '{','.join(key)}' AS key_columns, "
                     f"count(*) AS duplicate_keys, coalesce(sum(n - 1), 0) AS excess_rows FROM "
                     f"(SELECT {cols}, count(*) AS n FROM {table} WHERE {not_null} GROUP BY {cols} HAVING count(*) > 1)")
    return ("SELECT table_name, key_columns, duplicate_keys, excess_rows FROM (\n"
            + "\nUNION ALL\n".join(parts) + "\n) ORDER BY ord")


def _conform() -> str:
    limits = {
        "listings": {"symbol": 10, "company_name": 255, "sector": 100, "industry": 100, "exchange": 50,
                     "currency": 3},
        "etl_runs": {"job_name": 255, "transformation_name": 255, "execution_type": 50, "status": 20,
                     "server_name": 100},
    }
    required = {"listings": ["stock_id", "symbol"], "etl_runs": ["execution_id", "job_name", "start_time", "status"]}
    row_id = {"listings": "stock_id", "etl_runs": "execution_id"}
    parts = []
    for table in ["listings", "etl_runs"]:
        src = (f"(SELECT *, coalesce(currency, 'USD') AS currency_d FROM {table})" if table == "listings"
               else table)
        for c in required[table]:
            parts.append(f"SELECT '{table}' AS table_name, {row_id[table]} AS row_id, '{c}' AS column_name, "
                         f"'not null' AS violation FROM {table} WHERE {c} IS NULL")
        for c, n in limits[table].items():
            col = "currency_d" if c == "currency" else c
            parts.append(f"SELECT '{table}', {row_id[table]}, '{c}', 'too long' FROM {src} WHERE length({col}) > {n}")
    return "\nUNION ALL\n".join(parts)


ORACLE_SQL: dict[str, str] = {
    "active_stocks": "SELECT stock_id, symbol, company_name FROM listings WHERE is_active ORDER BY symbol",

    "unusable_payloads": """
WITH v AS (
    SELECT *, CASE WHEN json_valid(json_response) THEN json_response END AS parsed FROM quote_payloads
), j AS (
    SELECT *, coalesce(json_type(parsed) = 'OBJECT', false) AS ok,
           CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS body
    FROM v
)
SELECT payload_id, stock_id, symbol, extraction_timestamp, http_status_code,
       CASE WHEN json_response IS NULL THEN 'no body'
            WHEN NOT ok THEN 'not json' ELSE 'no series' END AS reason,
       coalesce(body ->> 'Note', body ->> 'Error Message', body ->> 'Information') AS message
FROM j
WHERE NOT ok
   OR coalesce(json_type(body -> '$."Time Series (Daily)"') <> 'OBJECT', true)
   OR coalesce(len(json_keys(body, '$."Time Series (Daily)"')) = 0, true)""",

    "extract_quote_payloads": """
WITH v AS (
    SELECT *, CASE WHEN json_valid(json_response) THEN json_response END AS parsed FROM quote_payloads
), o AS (
    SELECT *, CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS body FROM v
), e AS (
    SELECT payload_id, stock_id, symbol, extraction_timestamp, body AS json_response,
           unnest(json_keys(body, '$."Time Series (Daily)"')) AS k
    FROM o
    WHERE json_type(body -> '$."Time Series (Daily)"') = 'OBJECT'
), f AS (
    SELECT *, json_response -> ('$."Time Series (Daily)"."' || k || '"') AS bar FROM e
)
SELECT payload_id, stock_id, symbol, k AS price_date,
       CASE WHEN regexp_full_match(bar ->> '1. open', '-?[0-9]+(\\.[0-9]+)?')
            THEN TRY_CAST(bar ->> '1. open' AS DECIMAL(15,4)) END AS open_price,
       CASE WHEN regexp_full_match(bar ->> '2. high', '-?[0-9]+(\\.[0-9]+)?')
            THEN TRY_CAST(bar ->> '2. high' AS DECIMAL(15,4)) END AS high_price,
       CASE WHEN regexp_full_match(bar ->> '3. low', '-?[0-9]+(\\.[0-9]+)?')
            THEN TRY_CAST(bar ->> '3. low' AS DECIMAL(15,4)) END AS low_price,
       CASE WHEN regexp_full_match(bar ->> '4. close', '-?[0-9]+(\\.[0-9]+)?')
            THEN TRY_CAST(bar ->> '4. close' AS DECIMAL(15,4)) END AS close_price,
       CASE WHEN regexp_full_match(bar ->> '5. volume', '-?[0-9]+')
            THEN TRY_CAST(bar ->> '5. volume' AS BIGINT) END AS volume,
       extraction_timestamp
FROM f""",

    "clean_raw_bars": CLEAN_BARS,

    "rejected_bars": f"""
SELECT stock_id, symbol, price_date, close_price, {REJECT_MESSAGE} AS validation_message
FROM raw_bars WHERE NOT {VALID_BAR}""",

    "stage_csv_round_trip": f"""
SELECT stock_id, symbol, price_date, open_price, high_price, low_price, close_price, volume, price_change,
       price_change_pct, daily_return, date_trunc('millisecond', extraction_timestamp) AS extraction_timestamp
FROM ({CLEAN_BARS})""",

    "intraday_range": f"""
SELECT stock_id, price_date, close_price, {_r4('high_price - low_price')} AS intraday_range,
       {_r4('(high_price - low_price) / open_price * 100')} AS intraday_range_pct
FROM ({CLEAN_BARS})""",

    "sma_columns": f"""{SERIES}
SELECT stock_id, price_date, close_price, {_sma(10)} AS sma_10, {_sma(20)} AS sma_20, {_sma(50)} AS sma_50,
       {_sma(200)} AS sma_200
FROM w""",

    "bollinger_columns": f"""{SERIES}
SELECT stock_id, price_date,
       CASE WHEN bar >= 20 THEN {_r4(BB_MEAN)} END AS bb_middle,
       CASE WHEN bar >= 20 THEN {_r4(f'{BB_MEAN} + 2.0 * {BB_SD}')} END AS bb_upper,
       CASE WHEN bar >= 20 THEN {_r4(f'{BB_MEAN} - 2.0 * {BB_SD}')} END AS bb_lower,
       CASE WHEN bar >= 20 THEN {_r4(f'({BB_MEAN} + 2.0 * {BB_SD}) - ({BB_MEAN} - 2.0 * {BB_SD})')} END AS bb_width
FROM w""",

    "crossovers_from_prices": f"""{SERIES}, m AS (
    SELECT stock_id, price_date, {_sma(50)} AS sma_50, {_sma(200)} AS sma_200 FROM w
), p AS (
    SELECT *, lag(sma_50) OVER (PARTITION BY stock_id ORDER BY price_date) AS prev_sma_50,
              lag(sma_200) OVER (PARTITION BY stock_id ORDER BY price_date) AS prev_sma_200 FROM m
)
SELECT p.stock_id, l.symbol, price_date, sma_50, sma_200, prev_sma_50, prev_sma_200,
       CASE WHEN prev_sma_50 < prev_sma_200 AND sma_50 > sma_200 THEN 'Golden Cross (Bullish)'
            ELSE 'Death Cross (Bearish)' END AS crossover_type
FROM p JOIN listings l ON l.stock_id = p.stock_id
WHERE (prev_sma_50 < prev_sma_200 AND sma_50 > sma_200) OR (prev_sma_50 > prev_sma_200 AND sma_50 < sma_200)""",

    "register_listings": """
SELECT stock_id, symbol, company_name, sector, industry, exchange, coalesce(currency, 'USD') AS currency,
       coalesce(is_active, true) AS is_active, created_at, updated_at
FROM listings QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY stock_id) = 1""",

    "delete_stocks": """
WITH gone AS (SELECT DISTINCT stock_id FROM listings WHERE is_active = false)
SELECT table_name, rows_deleted, rows_kept FROM (
    SELECT 0 AS ord, 'listings' AS table_name, count(*) FILTER (WHERE g.stock_id IS NOT NULL) AS rows_deleted,
           count(*) FILTER (WHERE g.stock_id IS NULL) AS rows_kept
    FROM listings t LEFT JOIN gone g ON g.stock_id = t.stock_id
    UNION ALL
    SELECT 1, 'daily_bars', count(*) FILTER (WHERE g.stock_id IS NOT NULL), count(*) FILTER (WHERE g.stock_id IS NULL)
    FROM daily_bars t LEFT JOIN gone g ON g.stock_id = t.stock_id
    UNION ALL
    SELECT 2, 'indicator_values', count(*) FILTER (WHERE g.stock_id IS NOT NULL),
           count(*) FILTER (WHERE g.stock_id IS NULL)
    FROM indicator_values t LEFT JOIN gone g ON g.stock_id = t.stock_id
    UNION ALL
    SELECT 3, 'fundamentals', count(*) FILTER (WHERE g.stock_id IS NOT NULL),
           count(*) FILTER (WHERE g.stock_id IS NULL)
    FROM fundamentals t LEFT JOIN gone g ON g.stock_id = t.stock_id
) ORDER BY ord""",

    "latest_prices": """
SELECT l.symbol, l.company_name, l.sector, b.price_date, b.close_price, b.volume, b.daily_return, b.price_change_pct
FROM listings l JOIN daily_bars b ON b.stock_id = l.stock_id
WHERE l.is_active AND b.price_date = (SELECT max(price_date) FROM daily_bars x WHERE x.stock_id = b.stock_id)
ORDER BY l.symbol""",

    "stock_performance": f"""
SELECT l.stock_id, l.symbol, l.company_name, count(b.stock_id) AS trading_days, min(b.price_date) AS first_date,
       max(b.price_date) AS last_date, {_exact_mean_double('b.close_price', 4)} AS avg_price,
       min(b.low_price) AS period_low, max(b.high_price) AS period_high,
       CAST(sum(b.volume) AS DOUBLE) / count(b.volume) AS avg_volume,
       {_exact_mean_double('b.daily_return', 6)} AS avg_daily_return
FROM listings l LEFT JOIN daily_bars b ON b.stock_id = l.stock_id
WHERE l.is_active
GROUP BY l.stock_id, l.symbol, l.company_name""",

    "latest_price": """
SELECT symbol, price_date, close_price, daily_return FROM (
    SELECT l.symbol, b.price_date, b.close_price, b.daily_return,
           row_number() OVER (PARTITION BY l.stock_id ORDER BY b.price_date DESC, b.price_id DESC) AS rn
    FROM listings l JOIN daily_bars b ON b.stock_id = l.stock_id)
WHERE rn = 1""",

    "moving_average_as_of": """
WITH req AS (
    SELECT f.overview_id, f.stock_id, f.overview_date, p.time_period
    FROM fundamentals f CROSS JOIN (VALUES (50), (200)) p(time_period)
), ranked AS (
    SELECT r.overview_id, r.time_period, b.close_price,
           row_number() OVER (PARTITION BY r.overview_id, r.time_period
                              ORDER BY b.price_date DESC, b.price_id DESC) AS rn
    FROM req r JOIN daily_bars b ON b.stock_id = r.stock_id AND b.price_date <= r.overview_date
)
SELECT r.overview_id, r.stock_id, r.overview_date, CAST(r.time_period AS INTEGER) AS time_period,
       (SELECT CAST(CAST(sum(close_price) * 10000 AS HUGEINT) AS DOUBLE) / CAST(count(close_price) * 10000 AS DOUBLE)
        FROM ranked k WHERE k.overview_id = r.overview_id AND k.time_period = r.time_period
          AND k.rn <= r.time_period) AS moving_average
FROM req r""",

    "recent_prices": """
SELECT l.symbol, b.price_date, b.open_price, b.close_price, b.volume, b.daily_return
FROM listings l JOIN daily_bars b ON b.stock_id = l.stock_id
ORDER BY l.symbol, b.price_date DESC, b.price_id DESC LIMIT 30""",

    "latest_n_per_stock": """
SELECT symbol, CAST(recency_rank AS INTEGER) AS recency_rank, price_date, open_price, close_price, volume,
       daily_return
FROM (SELECT l.symbol, b.*, row_number() OVER (PARTITION BY b.stock_id
                                              ORDER BY b.price_date DESC, b.price_id DESC) AS recency_rank
      FROM listings l JOIN daily_bars b ON b.stock_id = l.stock_id)
WHERE recency_rank <= 10""",

    "price_history": f"""
SELECT l.symbol, b.price_date, b.close_price
FROM listings l JOIN daily_bars b ON b.stock_id = l.stock_id
WHERE l.is_active AND b.price_date >= {AS_OF_PRICES} - INTERVAL 14 DAY
ORDER BY l.symbol, b.price_date""",

    "price_series": f"""
SELECT l.symbol, CAST(epoch_ms(CAST(b.price_date AS TIMESTAMP)) AS BIGINT) AS timestamp_ms,
       CAST(b.close_price AS DOUBLE) AS close
FROM listings l JOIN daily_bars b ON b.stock_id = l.stock_id
WHERE l.is_active AND b.price_date >= {AS_OF_PRICES} - INTERVAL 14 DAY""",

    "top_volume": f"""
SELECT l.symbol, l.company_name, count(*) AS trading_days, {_round_mean('b.volume', 0, 0)} AS avg_volume,
       {_round_mean('b.close_price', 4, 2)} AS avg_price
FROM listings l JOIN daily_bars b ON b.stock_id = l.stock_id
WHERE b.price_date >= {AS_OF_PRICES} - INTERVAL 30 DAY
GROUP BY l.stock_id, l.symbol, l.company_name
ORDER BY avg_volume DESC NULLS FIRST, l.symbol LIMIT 10""",

    "recent_returns": f"""
WITH r AS (
    SELECT l.symbol, b.price_date, b.price_id, b.close_price,
           lag(b.close_price) OVER (PARTITION BY b.stock_id ORDER BY b.price_date, b.price_id) AS prev_close
    FROM listings l JOIN daily_bars b ON b.stock_id = l.stock_id
    WHERE b.price_date >= {AS_OF_PRICES} - INTERVAL 5 DAY
)
SELECT symbol, price_date, close_price, prev_close,
       CASE WHEN prev_close IS NOT NULL THEN
           {_round_ratio('(close_price - prev_close) * 10000 * 100', 'prev_close * 10000', 2)} END AS daily_return_pct
FROM r ORDER BY symbol, price_date DESC""",

    "sma_trend": f"""
WITH m AS (
    SELECT l.symbol, b.price_date, b.price_id, b.close_price,
           sum(b.close_price) OVER w10 AS s10, count(b.close_price) OVER w10 AS n10,
           sum(b.close_price) OVER w50 AS s50, count(b.close_price) OVER w50 AS n50
    FROM listings l JOIN daily_bars b ON b.stock_id = l.stock_id
    WHERE l.is_active
    WINDOW w10 AS (PARTITION BY b.stock_id ORDER BY b.price_date, b.price_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
           w50 AS (PARTITION BY b.stock_id ORDER BY b.price_date, b.price_id ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
)
SELECT symbol, price_date, CAST(round(close_price, 2) AS DECIMAL(38,2)) AS close_price,
       {_round_ratio('s10 * 10000', 'n10 * 10000', 2)} AS sma_10,
       {_round_ratio('s50 * 10000', 'n50 * 10000', 2)} AS sma_50,
       CASE WHEN s10 * n50 > s50 * n10 THEN 'Bullish' WHEN s10 * n50 < s50 * n10 THEN 'Bearish' ELSE 'Neutral' END
           AS trend_signal
FROM m WHERE price_date >= {AS_OF_PRICES} - INTERVAL 30 DAY
ORDER BY symbol, price_date""",

    "volatility": f"""
SELECT l.symbol, l.company_name, count(*) AS trading_days,
       CAST({_round_mean('b.daily_return', 6, 4)} AS DOUBLE) AS avg_return,
       round(stddev_samp(b.daily_return), 4) AS volatility,
       CAST(round(min(b.daily_return), 4) AS DOUBLE) AS worst_day,
       CAST(round(max(b.daily_return), 4) AS DOUBLE) AS best_day
FROM listings l JOIN daily_bars b ON b.stock_id = l.stock_id
WHERE b.price_date >= {AS_OF_PRICES} - INTERVAL 90 DAY AND b.daily_return IS NOT NULL
GROUP BY l.stock_id, l.symbol, l.company_name
ORDER BY volatility DESC NULLS FIRST, l.symbol""",

    "ytd_performance": f"""
WITH bounds AS (
    SELECT stock_id, min(price_date) FILTER (WHERE year(price_date) = year({AS_OF_PRICES})) AS ytd_start_date,
           max(price_date) AS last_date
    FROM daily_bars GROUP BY stock_id
)
SELECT l.symbol, l.company_name, f.close_price AS ytd_open, c.close_price AS current_price,
       {_round_ratio('(c.close_price - f.close_price) * 10000 * 100', 'f.close_price * 10000', 2)} AS ytd_return_pct,
       b.ytd_start_date, b.last_date
FROM bounds b
JOIN listings l ON l.stock_id = b.stock_id
JOIN daily_bars f ON f.stock_id = b.stock_id AND f.price_date = b.ytd_start_date
JOIN daily_bars c ON c.stock_id = b.stock_id AND c.price_date = b.last_date
WHERE b.ytd_start_date IS NOT NULL
ORDER BY ytd_return_pct DESC""",

    "recent_indicators": f"""
SELECT l.symbol, i.indicator_date, i.indicator_type, i.indicator_value, i.time_period, i.series_type
FROM listings l JOIN indicator_values i ON i.stock_id = l.stock_id
WHERE i.indicator_date >= {AS_OF_INDICATORS} - INTERVAL 30 DAY
ORDER BY i.indicator_date DESC, i.indicator_type NULLS LAST, i.time_period NULLS LAST, i.series_type NULLS LAST""",

    "sma_comparison": f"""
SELECT l.symbol, i.indicator_date,
       max(i.indicator_value) FILTER (WHERE i.time_period = 10) AS sma_10,
       max(i.indicator_value) FILTER (WHERE i.time_period = 20) AS sma_20,
       max(i.indicator_value) FILTER (WHERE i.time_period = 50) AS sma_50,
       max(i.indicator_value) FILTER (WHERE i.time_period = 200) AS sma_200
FROM listings l JOIN indicator_values i ON i.stock_id = l.stock_id
WHERE lower(i.indicator_type) = 'sma' AND i.indicator_date >= {AS_OF_INDICATORS} - INTERVAL 30 DAY
GROUP BY l.symbol, i.indicator_date
ORDER BY l.symbol, i.indicator_date DESC""",

    "sma_crossovers": f"""
WITH p AS (
    SELECT stock_id, indicator_date,
           max(indicator_value) FILTER (WHERE time_period = 50) AS sma_50,
           max(indicator_value) FILTER (WHERE time_period = 200) AS sma_200
    FROM indicator_values WHERE lower(indicator_type) = 'sma' AND time_period IN (50, 200)
    GROUP BY stock_id, indicator_date
), g AS (
    SELECT *, lag(sma_50) OVER (PARTITION BY stock_id ORDER BY indicator_date) AS prev_50,
              lag(sma_200) OVER (PARTITION BY stock_id ORDER BY indicator_date) AS prev_200 FROM p
)
SELECT l.symbol, g.indicator_date, g.sma_50, g.sma_200,
       CASE WHEN prev_50 < prev_200 AND sma_50 > sma_200 THEN 'Golden Cross (Bullish)'
            WHEN prev_50 > prev_200 AND sma_50 < sma_200 THEN 'Death Cross (Bearish)'
            ELSE 'No Cross' END AS crossover_signal
FROM g JOIN listings l ON l.stock_id = g.stock_id
WHERE sma_50 IS NOT NULL AND sma_200 IS NOT NULL AND prev_50 IS NOT NULL AND prev_200 IS NOT NULL
  AND g.indicator_date >= {AS_OF_INDICATORS} - INTERVAL 90 DAY
ORDER BY g.indicator_date DESC""",

    "latest_rsi": f"""{LATEST_RSI}
SELECT l.symbol, r.rsi, r.indicator_date FROM listings l JOIN r ON r.stock_id = l.stock_id WHERE l.is_active""",

    "stock_comparison": STOCK_COMPARISON,

    "rsi_zones": f"""{LATEST_RSI}
SELECT l.symbol, r.rsi, {_fixed('r.rsi', 1)} AS rsi_display,
       CASE WHEN r.rsi < 30 THEN 'Oversold' WHEN r.rsi > 70 THEN 'Overbought' ELSE 'Neutral' END AS zone
FROM listings l JOIN r ON r.stock_id = l.stock_id WHERE l.is_active""",

    "format_comparison": FORMATTED,

    "search_comparison": _search("", "symbol", False),

    "export_comparison_csv": f"""
SELECT symbol, company, price, open, high, low, change, daily_return, rsi, volume, display_date FROM ({FORMATTED})""",

    "table_counts": """
SELECT 'listings' AS table_name, count(*) AS row_count FROM listings
UNION ALL SELECT 'daily_bars', count(*) FROM daily_bars
UNION ALL SELECT 'indicator_values', count(*) FROM indicator_values
UNION ALL SELECT 'fundamentals', count(*) FROM fundamentals
UNION ALL SELECT 'etl_runs', count(*) FROM etl_runs
UNION ALL SELECT 'quality_checks', count(*) FROM quality_checks""",

    "duplicate_bars": """
SELECT stock_id, price_date, count(*) AS duplicate_count FROM daily_bars
GROUP BY stock_id, price_date HAVING count(*) > 1""",

    "date_coverage": """
SELECT l.stock_id, l.symbol, min(b.price_date) AS first_date, max(b.price_date) AS last_date,
       count(DISTINCT b.price_date) AS trading_days,
       CAST(max(b.price_date) - min(b.price_date) AS INTEGER) AS date_range_days
FROM listings l LEFT JOIN daily_bars b ON b.stock_id = l.stock_id
GROUP BY l.stock_id, l.symbol ORDER BY l.symbol""",

    "null_counts": """
SELECT 'open_price' AS column_name, count(*) FILTER (WHERE open_price IS NULL) AS null_count FROM daily_bars
UNION ALL SELECT 'close_price', count(*) FILTER (WHERE close_price IS NULL) FROM daily_bars
UNION ALL SELECT 'volume', count(*) FILTER (WHERE volume IS NULL) FROM daily_bars""",

    "nonpositive_prices": """
SELECT l.symbol, b.price_date, b.open_price, b.high_price, b.low_price, b.close_price
FROM daily_bars b JOIN listings l ON l.stock_id = b.stock_id
WHERE b.open_price <= 0 OR b.high_price <= 0 OR b.low_price <= 0 OR b.close_price <= 0""",

    "invalid_ohlc": """
SELECT l.symbol, b.price_date, b.high_price, b.low_price, b.open_price, b.close_price
FROM daily_bars b JOIN listings l ON l.stock_id = b.stock_id
WHERE b.high_price < b.low_price OR b.high_price < b.open_price OR b.high_price < b.close_price
   OR b.low_price > b.open_price OR b.low_price > b.close_price""",

    "quality_summary": f"""
SELECT 'Total Stocks' AS metric, CAST(count(*) AS VARCHAR) AS value FROM listings
UNION ALL SELECT 'Active Stocks', CAST(count(*) FILTER (WHERE is_active) AS VARCHAR) FROM listings
UNION ALL SELECT 'Total Price Records', CAST(count(*) AS VARCHAR) FROM daily_bars
UNION ALL SELECT 'Avg Records per Stock',
    CAST({_round_ratio('count(*)', 'count(DISTINCT stock_id)', 2)} AS VARCHAR) FROM daily_bars
UNION ALL SELECT 'Price Records with NULLs',
    CAST(count(*) FILTER (WHERE open_price IS NULL OR close_price IS NULL OR volume IS NULL) AS VARCHAR)
    FROM daily_bars""",

    "check_violations": _violations(),

    "conform_rows": _conform(),

    "key_violations": _key_violations(),

    "orphan_rows": """
SELECT 'daily_bars' AS table_name, 'stock_id' AS column_name, count(*) AS orphan_rows FROM daily_bars c
WHERE c.stock_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM listings p WHERE p.stock_id = c.stock_id)
UNION ALL SELECT 'indicator_values', 'stock_id', count(*) FROM indicator_values c
WHERE c.stock_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM listings p WHERE p.stock_id = c.stock_id)
UNION ALL SELECT 'fundamentals', 'stock_id', count(*) FROM fundamentals c
WHERE c.stock_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM listings p WHERE p.stock_id = c.stock_id)
UNION ALL SELECT 'quality_checks', 'execution_id', count(*) FROM quality_checks c
WHERE c.execution_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM etl_runs p WHERE p.execution_id = c.execution_id)""",

    "execution_summary": """
SELECT job_name, count(*) AS total_executions, count(*) FILTER (WHERE status = 'SUCCESS') AS successful_runs,
       count(*) FILTER (WHERE status = 'FAILED') AS failed_runs,
       CAST(sum(duration_seconds) AS DOUBLE) / count(duration_seconds) AS avg_duration_seconds,
       max(start_time) AS last_execution, sum(records_processed) AS total_records_processed
FROM etl_runs GROUP BY job_name ORDER BY last_execution DESC""",

    "latest_runs": """
SELECT execution_id, job_name, transformation_name, start_time, end_time, duration_seconds, status,
       records_processed, records_inserted, records_updated, records_rejected
FROM etl_runs ORDER BY start_time DESC, execution_id DESC LIMIT 20""",

    "success_rate": f"""
SELECT job_name, count(*) AS total_runs, count(*) FILTER (WHERE status = 'SUCCESS') AS successful_runs,
       count(*) FILTER (WHERE status = 'FAILED') AS failed_runs,
       {_round_ratio("count(*) FILTER (WHERE status = 'SUCCESS') * 100", 'count(*)', 2)} AS success_rate_pct,
       {_round_mean('duration_seconds', 0, 2)} AS avg_duration_sec, max(start_time) AS last_run
FROM etl_runs GROUP BY job_name ORDER BY last_run DESC""",

    "failed_runs": """
SELECT execution_id, job_name, transformation_name, start_time, duration_seconds, error_message
FROM etl_runs WHERE status = 'FAILED' ORDER BY start_time DESC, execution_id DESC LIMIT 10""",

    "daily_run_stats": f"""
SELECT CAST(start_time AS DATE) AS execution_date, count(*) AS total_runs,
       count(*) FILTER (WHERE status = 'SUCCESS') AS successful_runs, sum(records_processed) AS total_records,
       {_round_mean('duration_seconds', 0, 2)} AS avg_duration_sec
FROM etl_runs WHERE start_time >= CAST({AS_OF_RUNS} - INTERVAL 30 DAY AS TIMESTAMP)
GROUP BY CAST(start_time AS DATE) ORDER BY execution_date DESC""",

    "quality_issues": f"""
SELECT table_name, check_type, count(*) AS check_count, sum(records_checked) AS total_records_checked,
       sum(records_failed) AS total_records_failed, {_round_mean('failure_percentage', 2, 2)} AS avg_failure_pct,
       max(check_timestamp) AS last_check
FROM quality_checks GROUP BY table_name, check_type ORDER BY total_records_failed DESC""",

    "price_gaps": """
WITH spans AS (SELECT stock_id, min(price_date) AS first_day, max(price_date) AS last_day FROM daily_bars
               WHERE isodow(price_date) < 6 AND strftime(price_date, '%m-%d') NOT IN ('01-01', '07-04', '12-25')
               GROUP BY stock_id),
calendar AS (SELECT stock_id, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day FROM spans),
numbered AS (SELECT c.stock_id, day, EXISTS (SELECT 1 FROM daily_bars b WHERE b.stock_id = c.stock_id
                                             AND b.price_date = day) AS stored
             FROM calendar c WHERE isodow(day) < 6 AND strftime(day, '%m-%d') NOT IN ('01-01', '07-04', '12-25')),
runs AS (SELECT *, count(*) FILTER (WHERE stored) OVER (PARTITION BY stock_id ORDER BY day) AS run FROM numbered)
SELECT r.stock_id, l.symbol, min(day) AS gap_start, max(day) AS gap_end, count(*) AS missing_days
FROM runs r LEFT JOIN listings l ON l.stock_id = r.stock_id WHERE NOT stored GROUP BY r.stock_id, l.symbol, run""",

    "fundamentals_latest": """
WITH newest AS (SELECT * FROM fundamentals QUALIFY row_number() OVER (
                    PARTITION BY stock_id ORDER BY overview_date DESC, created_at DESC, overview_id DESC) = 1),
ranged AS (SELECT n.*, (SELECT max(high_price) FROM daily_bars b WHERE b.stock_id = n.stock_id AND high_price > 0
                        AND price_date BETWEEN n.overview_date - 363 AND n.overview_date) AS bars_high,
                  (SELECT min(low_price) FROM daily_bars b WHERE b.stock_id = n.stock_id AND low_price > 0
                   AND price_date BETWEEN n.overview_date - 363 AND n.overview_date) AS bars_low FROM newest n)
SELECT overview_id, r.stock_id, l.symbol, overview_date, market_cap, pe_ratio, peg_ratio, book_value, dividend_per_share,
       dividend_yield, eps, revenue_per_share, profit_margin, week_52_high, week_52_low, moving_avg_50, moving_avg_200,
       shares_outstanding, bars_high, bars_low, week_52_high - bars_high AS high_difference,
       week_52_low - bars_low AS low_difference,
       CASE WHEN week_52_high - bars_high IS NOT NULL AND week_52_low - bars_low IS NOT NULL
            THEN week_52_high = bars_high AND week_52_low = bars_low END AS range_matches
FROM ranged r LEFT JOIN listings l ON l.stock_id = r.stock_id""",

    "fundamentals_quality": """
SELECT stock_id, count(*) AS snapshots, count(*) - count(DISTINCT overview_date) AS repeated_snapshots,
       count(*) FILTER (WHERE pe_ratio < 0) AS negative_pe,
       count(*) FILTER (WHERE week_52_low > week_52_high) AS inverted_ranges
FROM fundamentals GROUP BY stock_id""",

    "upsert_fundamentals": """
WITH ordered AS (SELECT *, row_number() OVER up AS turn, count(*) OVER (PARTITION BY stock_id, overview_date) AS n,
                        first_value(overview_id) OVER up AS first_id, first_value(created_at) OVER up AS first_created
                 FROM fundamentals WINDOW up AS (PARTITION BY stock_id, overview_date ORDER BY created_at, overview_id))
SELECT first_id AS overview_id, stock_id, overview_date, market_cap, pe_ratio, peg_ratio, book_value, dividend_per_share,
       dividend_yield, eps, revenue_per_share, profit_margin, week_52_high, week_52_low, moving_avg_50, moving_avg_200,
       shares_outstanding, first_created AS created_at,
       CASE WHEN n > 1 THEN (SELECT max(created_at) FROM fundamentals) ELSE updated_at END AS updated_at
FROM ordered WHERE turn = n""",

    "period_bars": """
WITH daily AS (SELECT * FROM daily_bars QUALIFY row_number() OVER (PARTITION BY stock_id, price_date ORDER BY price_id) = 1),
dated AS (SELECT *, unnest(['week', 'month']) AS period FROM daily)
SELECT stock_id, period, CAST(date_trunc(period, price_date) AS DATE) AS period_start,
       first(open_price ORDER BY price_date) AS open_price, max(high_price) AS high_price, min(low_price) AS low_price,
       last(close_price ORDER BY price_date) AS close_price, CAST(sum(volume) AS BIGINT) AS volume, count(*) AS trading_days
FROM dated GROUP BY ALL""",

    "bar_revisions": f"""
WITH valid AS (SELECT * REPLACE (CAST(price_date AS DATE) AS price_date) FROM raw_bars WHERE {VALID_BAR}),
firsts AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY stock_id, price_date ORDER BY extraction_timestamp,
               close_price, open_price, high_price, low_price, volume NULLS FIRST) = 1),
lasts AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY stock_id, price_date ORDER BY extraction_timestamp DESC,
              close_price, open_price, high_price, low_price, volume NULLS FIRST) = 1)
SELECT f.stock_id, f.price_date, f.extraction_timestamp AS first_extracted, l.extraction_timestamp AS last_extracted,
       f.open_price AS first_open, l.open_price AS last_open, f.high_price AS first_high, l.high_price AS last_high,
       f.low_price AS first_low, l.low_price AS last_low, f.close_price AS first_close, l.close_price AS last_close,
       f.volume AS first_volume, l.volume AS last_volume
FROM firsts f JOIN lasts l ON f.stock_id = l.stock_id AND f.price_date = l.price_date
WHERE (f.open_price, f.high_price, f.low_price, f.close_price) <> (l.open_price, l.high_price, l.low_price, l.close_price)
   OR f.volume IS DISTINCT FROM l.volume""",

    "refresh_listing_status": """
WITH newest AS (SELECT stock_id, max(price_date) >= (SELECT max(price_date) FROM daily_bars) - 30 AS trades
                FROM daily_bars GROUP BY stock_id),
judged AS (SELECT l.*, CASE WHEN n.stock_id IS NULL THEN is_active ELSE trades END AS flag
           FROM listings l LEFT JOIN newest n ON n.stock_id = l.stock_id)
SELECT stock_id, symbol, company_name, sector, industry, exchange, currency, flag AS is_active, created_at,
       CASE WHEN flag IS DISTINCT FROM is_active THEN (SELECT max(created_at) FROM daily_bars) ELSE updated_at END AS updated_at
FROM judged""",

    "return_correlations": """
WITH daily AS (SELECT * FROM daily_bars QUALIFY row_number() OVER (PARTITION BY stock_id, price_date ORDER BY price_id) = 1),
steps AS (SELECT stock_id, price_date, CAST(close_price AS DOUBLE) AS now, lag(CAST(close_price AS DOUBLE)) OVER w AS last,
                 lag(price_date) OVER w AS previous_date
          FROM daily WINDOW w AS (PARTITION BY stock_id ORDER BY price_date)),
moves AS (SELECT stock_id, price_date, previous_date, now / last - 1 AS r FROM steps WHERE now > 0 AND last > 0)
SELECT a.stock_id AS stock_a, b.stock_id AS stock_b, count(*) AS common_days,
       CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS correlation
FROM moves a JOIN moves b ON a.price_date = b.price_date AND a.previous_date = b.previous_date AND a.stock_id < b.stock_id
GROUP BY ALL HAVING count(*) >= 2""",
}
