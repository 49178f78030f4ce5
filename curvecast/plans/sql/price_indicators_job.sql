-- Indicators by sliding windows and by their recursion, bar after bar.
-- uses: current_bars
WITH RECURSIVE bars AS (
    SELECT ticker, trade_date, close_price AS c, row_number() OVER own AS n, lag(c) OVER own AS before
    FROM current_bars
    WHERE isfinite(close_price) AND close_price > 0
    WINDOW own AS (PARTITION BY ticker ORDER BY trade_date)
), averages AS (
    SELECT ticker, n, c AS ema, NULL::DOUBLE AS gain, NULL::DOUBLE AS loss FROM bars WHERE n = 1
    UNION ALL
    SELECT b.ticker, b.n, (2 * c + 89 * ema) / 91,
        coalesce((greatest(c - before, 0) + 13 * gain) / 14, greatest(c - before, 0)),
        coalesce((greatest(before - c, 0) + 13 * loss) / 14, greatest(before - c, 0))
    FROM averages a JOIN bars b ON b.ticker = a.ticker AND b.n = a.n + 1
)
SELECT ticker, trade_date, if(n >= 90, avg(c) OVER latest, NULL) AS sma, ema,
    if(n > 90, stddev_samp(c / before - 1) OVER latest, NULL) AS volatility, 100 * gain / nullif(gain + loss, 0) AS rsi
FROM bars JOIN averages USING (ticker, n)
WINDOW latest AS (PARTITION BY ticker ORDER BY n ROWS 89 PRECEDING)
