-- A full search of the feed before and after the last refresh, side by side.
-- uses: listed_tickers
WITH bars AS (
    SELECT is_new, ticker, arg_max_null(close_price, bar_id) AS close,
        row_number() OVER (PARTITION BY is_new, ticker ORDER BY trade_date DESC) AS r
    FROM price_bars JOIN listed_tickers USING (ticker)
    JOIN (VALUES (false), (true)) states(is_new) ON is_new OR received_at < TIMESTAMP '2025-03-29'
    GROUP BY is_new, ticker, trade_date
), usable AS (
    SELECT is_new, ticker, max(close) FILTER (r = 91) AS base, avg(close) FILTER (r <= 90) AS mean_close
    FROM bars
    WHERE r <= 91 AND isfinite(close)
    GROUP BY is_new, ticker
    HAVING count(*) = 91 AND base <> 0
), curves AS (
    SELECT is_new, ticker, r, close / base - 1 AS ratio, mean_close
    FROM bars JOIN usable USING (is_new, ticker)
    WHERE r <= 90
), shortlists AS (
    SELECT is_new, t.ticker AS target, c.ticker,
        round(sum((t.ratio - c.ratio) ^ 2), 5) AS ssd, max(abs(t.mean_close - c.mean_close)) AS price_gap
    FROM curves t JOIN curves c USING (is_new, r)
    WHERE t.ticker <> c.ticker
    GROUP BY is_new, t.ticker, c.ticker
    QUALIFY row_number() OVER (PARTITION BY is_new, t.ticker ORDER BY ssd, c.ticker) <= 6
), ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY is_new, target ORDER BY round(price_gap, 8), ssd, ticker))::INT AS rank
    FROM shortlists
)
SELECT target, ticker, max(rank) FILTER (NOT is_new) AS old_rank, max(rank) FILTER (is_new) AS new_rank,
    max(ssd) FILTER (is_new) AS ssd, max(price_gap) FILTER (is_new) AS price_gap
FROM ranked
GROUP BY target, ticker
