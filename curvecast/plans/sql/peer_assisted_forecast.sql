-- The forecast from the peers' previous move.
-- uses: numbered_bars
WITH usable AS (
    SELECT ticker, max(close_price) FILTER (r = 181) AS base
    FROM numbered_bars
    WHERE r <= 182 AND priced AND open_price > 0 AND close_price > 0
    GROUP BY ticker
    HAVING count(*) = 182
), bars AS (
    SELECT ticker, r, x, y, close_price / base - 1 AS ratio,
        x / lead(x) OVER (PARTITION BY ticker ORDER BY r) - 1 AS last_move
    FROM numbered_bars JOIN usable USING (ticker)
    WHERE r <= 181
), peers AS (
    SELECT t.ticker AS target, c.ticker
    FROM bars t JOIN bars c ON t.r = c.r AND t.ticker <> c.ticker
    WHERE t.r BETWEEN 91 AND 180
    GROUP BY t.ticker, c.ticker
    QUALIFY row_number() OVER (PARTITION BY t.ticker ORDER BY round(sum((t.ratio - c.ratio) ^ 2), 5), c.ticker) <= 6
), signals AS (
    SELECT target AS ticker, r, avg(last_move) AS z FROM peers JOIN bars USING (ticker) WHERE r <= 180 GROUP BY ALL
), slopes AS (
    SELECT ticker, coalesce(sum(z * (y / x - 1)) / nullif(sum(z * z), 0), 0) AS slope
    FROM bars JOIN signals USING (ticker, r)
    WHERE r > 90
    GROUP BY ticker
)
SELECT ticker, slope, sqrt(avg((x * (1 + slope * z) - y) ^ 2)) AS rmse, sqrt(avg((x - y) ^ 2)) AS naive_rmse
FROM bars JOIN signals USING (ticker, r) JOIN slopes USING (ticker)
WHERE r <= 90
GROUP BY ALL
