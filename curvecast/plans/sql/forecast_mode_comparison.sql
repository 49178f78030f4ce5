-- The errors of the legacy and of the honest line on the same bars.
-- uses: weighted_examples
WITH RECURSIVE bars AS (
    SELECT e.*, close_price, lead(e.y, 90) OVER (PARTITION BY ticker ORDER BY r) AS reported
    FROM weighted_examples e JOIN numbered_bars USING (ticker, r)
), descent AS (
    SELECT ticker, avg(close_price ^ 2) AS xx, avg(close_price * y) AS xy, 0 AS t, 0::DOUBLE AS w, false AS done
    FROM bars
    WHERE r >= 92
    GROUP BY ticker
    UNION ALL
    SELECT ticker, xx, xy, t + 1, if(abs(next_w) <= 1e300, next_w, NULL),
        abs(next_w) > 1e300 OR t + 1 = 100000 OR t >= 1 AND abs(next_w - w) < 0.001 * greatest(abs(next_w), 1)
    FROM (SELECT *, w - 0.001 / sqrt(t + 1) * (xx * w - xy) AS next_w FROM descent WHERE NOT done)
)
SELECT ticker,
    sqrt(avg((w * close_price - reported) ^ 2)) AS reported_rmse,
    sqrt(avg((reported - y) ^ 2)) AS truth_rmse,
    sqrt(avg((w * close_price - y) ^ 2)) AS legacy_rmse,
    sqrt(avg((weight * x - y) ^ 2)) AS honest_rmse
FROM bars JOIN descent USING (ticker)
WHERE done AND r BETWEEN 2 AND 90
GROUP BY ticker
