-- Each ticker's past stretch that is closest to the target's present curve.
-- uses: past_curves
WITH best AS (
    SELECT ticker, r, trade_date AS end_date,
        round(list_distance(ratios, (SELECT ratios FROM past_curves WHERE ticker = 'ZQXV' AND r = 1)) ^ 2, 5) AS ssd
    FROM past_curves
    WHERE r - 1 >= if(ticker = 'ZQXV', 90, 20)
), followed AS (
    SELECT ticker, r,
        lag(close_price, 20) OVER (PARTITION BY ticker ORDER BY r) / nullif(close_price, 0) - 1 AS later_return
    FROM numbered_bars
)
SELECT ticker, end_date, ssd, if(isfinite(later_return), later_return, NULL) AS next_return
FROM best JOIN followed USING (ticker, r)
WHERE ssd IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY ssd, r) = 1
