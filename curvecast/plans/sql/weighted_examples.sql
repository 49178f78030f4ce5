-- Both periods of every usable ticker, with the weight of its line.
-- uses: numbered_bars
WITH lines AS (
    SELECT ticker,
        coalesce(
            sum(x * y) FILTER (r BETWEEN 91 AND 180) / nullif(sum(x * x) FILTER (r BETWEEN 91 AND 180), 0), 0
        ) AS weight
    FROM numbered_bars
    WHERE r <= 181 AND priced
    GROUP BY ticker
    HAVING count(*) = 181
)
SELECT ticker, r, trade_date, previous_open, x, y, weight
FROM numbered_bars JOIN lines USING (ticker)
WHERE r <= 180
