-- Every ticker's curve as of each of its bars.
-- uses: numbered_bars
WITH spans AS (
    SELECT ticker, r, trade_date,
        list(if(isfinite(close_price), close_price, NULL))
            OVER (PARTITION BY ticker ORDER BY r ROWS BETWEEN CURRENT ROW AND 90 FOLLOWING) AS closes
    FROM numbered_bars
)
SELECT ticker, r, trade_date, list_avg(closes[:90]) AS mean_close,
    CASE WHEN list_count(closes) = 91 AND closes[91] <> 0
        THEN list_transform(closes[:90], lambda c: c / closes[91] - 1) END AS ratios
FROM spans
