-- The line's test error for each training length.
-- uses: numbered_bars
WITH lines AS (
    SELECT ticker, train_len,
        coalesce(
            sum(x * y) FILTER (r BETWEEN 91 AND 90 + train_len)
                / nullif(sum(x * x) FILTER (r BETWEEN 91 AND 90 + train_len), 0),
            0
        ) AS weight
    FROM (SELECT *, unnest([30, 60, 90, 120, 180]) AS train_len FROM numbered_bars)
    WHERE r <= 91 + train_len AND priced
    GROUP BY ticker, train_len
    HAVING count(*) = 91 + train_len
)
SELECT ticker, train_len, weight, sqrt(avg((weight * x - y) ^ 2)) AS test_rmse,
    row_number() OVER (PARTITION BY ticker ORDER BY round(test_rmse, 8), train_len) = 1 AS is_best
FROM lines JOIN numbered_bars USING (ticker)
WHERE r <= 90
GROUP BY ticker, train_len, weight
