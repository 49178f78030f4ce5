-- Every ticker's return curve by the feed, raw and scaled.
-- uses: numbered_bars
WITH usable AS (
    SELECT ticker, max(close_price) FILTER (r = 91) AS base
    FROM numbered_bars
    WHERE r <= 91 AND isfinite(close_price)
    GROUP BY ticker
    HAVING count(*) = 91 AND base <> 0
), ratios AS (
    SELECT ticker, r, trade_date, close_price, close_price / base - 1 AS ratio
    FROM numbered_bars JOIN usable USING (ticker)
    WHERE r <= 90
)
SELECT *,
    coalesce((ratio - min(ratio) OVER own) / nullif(max(ratio) OVER own - min(ratio) OVER own, 0), 0) AS ratio_norm,
    avg(close_price) OVER own AS mean_close
FROM ratios
WINDOW own AS (PARTITION BY ticker)
