-- Earlier peers and what became of them.
-- uses: numbered_bars
WITH usable AS (
    SELECT ticker, max(close_price) FILTER (r = 91) AS later_base, max(close_price) FILTER (r = 181) AS earlier_base
    FROM numbered_bars
    WHERE r <= 181 AND isfinite(close_price)
    GROUP BY ticker
    HAVING count(*) = 181 AND later_base <> 0 AND earlier_base <> 0
), curves AS (
    SELECT ticker, r, close_price / if(r <= 90, later_base, earlier_base) - 1 AS ratio
    FROM numbered_bars JOIN usable USING (ticker)
    WHERE r <= 180
)
SELECT t.ticker AS target, c.ticker,
    round(sum((t.ratio - c.ratio) ^ 2) FILTER (t.r > 90), 5) AS ssd_then,
    round(sum((t.ratio - c.ratio) ^ 2) FILTER (t.r <= 90), 5) AS ssd_now,
    row_number() OVER (PARTITION BY t.ticker ORDER BY ssd_now, c.ticker) <= 6 AS still_peer
FROM curves t JOIN curves c ON t.r = c.r AND t.ticker <> c.ticker
GROUP BY t.ticker, c.ticker
QUALIFY row_number() OVER (PARTITION BY t.ticker ORDER BY ssd_then, c.ticker) <= 6
