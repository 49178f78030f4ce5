-- All tickers ranked on the target's own dates.
-- uses: current_bars
WITH bars AS (
    SELECT ticker, trade_date, close_price FROM current_bars WHERE isfinite(close_price)
), grid AS (
    SELECT trade_date AS day FROM bars WHERE ticker = 'ZQXV' ORDER BY trade_date DESC LIMIT 91
), prices AS (
    SELECT ticker, day, arg_max(close_price, trade_date) AS price, max(trade_date) < day AS filled
    FROM grid JOIN bars ON trade_date BETWEEN day - 7 AND day
    GROUP BY ticker, day
), usable AS (
    SELECT ticker, arg_min(price, day) AS base FROM prices GROUP BY ticker HAVING count(*) = 91 AND base <> 0
), curves AS (
    SELECT ticker, day, filled, price / base - 1 AS ratio FROM prices JOIN usable USING (ticker)
)
SELECT c.ticker, round(sum((t.ratio - c.ratio) ^ 2), 5) AS ssd, count(*) FILTER (c.filled)::INT AS n_filled,
    (row_number() OVER (ORDER BY ssd, c.ticker))::INT AS rank
FROM curves t JOIN curves c USING (day)
WHERE t.ticker = 'ZQXV' AND c.ticker <> 'ZQXV'
GROUP BY c.ticker
