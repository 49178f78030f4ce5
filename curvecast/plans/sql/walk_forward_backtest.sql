-- The line's errors on successive folds.
-- uses: numbered_bars
WITH fold_bars AS (
    SELECT b.*, fold_no, r <= 30 * fold_no AS tested, r BETWEEN 30 * fold_no + 1 AND 30 * fold_no + 90 AS trained
    FROM (SELECT ticker, r // 30 AS fold_no FROM numbered_bars WHERE r % 30 = 0) JOIN numbered_bars b USING (ticker)
    WHERE r BETWEEN 30 * fold_no - 29 AND 30 * fold_no + 91 AND priced
), lines AS (
    SELECT ticker, fold_no, coalesce(sum(x * y) FILTER (trained) / nullif(sum(x * x) FILTER (trained), 0), 0) AS weight
    FROM fold_bars
    GROUP BY ALL
    HAVING count(*) = 121
)
SELECT ticker, fold_no, min(trade_date) AS test_start, max(trade_date) AS test_end, weight,
    sqrt(avg((weight * x - y) ^ 2)) AS rmse, avg(abs(weight * x - y)) AS mae, sqrt(avg((x - y) ^ 2)) AS naive_rmse
FROM fold_bars JOIN lines USING (ticker, fold_no)
WHERE tested
GROUP BY ALL
