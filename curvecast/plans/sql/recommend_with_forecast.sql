-- Watched tickers' recommendations with their next price.
-- uses: feed_peers
WITH outlook AS (
    SELECT ticker, max(close_price) FILTER (r = 1) AS last_close,
        CASE WHEN bool_and(priced) THEN last_close * sum(x * y) / nullif(sum(x * x), 0) END AS next_price
    FROM numbered_bars
    WHERE r <= 90
    GROUP BY ticker
)
SELECT target, rank, ticker, ssd, price_gap, last_close, next_price
FROM feed_peers JOIN outlook USING (ticker)
WHERE target IN (SELECT ticker FROM watch_targets)
