-- Tickers with the same 91 newest closes.
-- uses: numbered_bars
WITH series AS (
    SELECT ticker, list(close_price + 0 ORDER BY r) AS closes, min(close_price) = max(close_price) AS is_flat
    FROM numbered_bars
    WHERE r <= 91 AND isfinite(close_price)
    GROUP BY ticker
    HAVING count(*) = 91
)
SELECT ticker, min(ticker) OVER twins AS group_ticker, count(*) OVER twins AS group_size, is_flat
FROM series
WINDOW twins AS (PARTITION BY closes)
QUALIFY group_size > 1
