-- The monotone fit by its closed form: the greatest, over all starts, of the least mean over all ends.
-- uses: weighted_examples
WITH knots AS (
    SELECT ticker, x, sum(y) AS total, count(*) AS n FROM weighted_examples WHERE r > 90 GROUP BY ALL
), stretches AS (
    SELECT ticker, a.x AS low, b.x, sum(b.total) OVER so_far / sum(b.n) OVER so_far AS mean
    FROM knots a JOIN knots b USING (ticker)
    WHERE a.x <= b.x
    WINDOW so_far AS (PARTITION BY ticker, a.x ORDER BY b.x)
), fitted AS (
    SELECT ticker, x, max(least_mean) AS level
    FROM (SELECT *, min(mean) OVER (PARTITION BY ticker, low ORDER BY x DESC) AS least_mean FROM stretches)
    GROUP BY ALL
), bracketed AS (
    SELECT ticker, trade_date, y, e.x,
        max(f.x) FILTER (f.x <= e.x) AS x0, max(level) FILTER (f.x <= e.x) AS y0,
        min(f.x) FILTER (f.x > e.x) AS x1, min(level) FILTER (f.x > e.x) AS y1
    FROM weighted_examples e JOIN fitted f USING (ticker)
    WHERE r <= 90
    GROUP BY ALL
)
SELECT ticker, trade_date, y AS trueprice, coalesce(y0 + (y1 - y0) * (x - x0) / (x1 - x0), y0, y1) AS predictprice
FROM bracketed
