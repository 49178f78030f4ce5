-- Every listed ticker's six recommendations by the price files.
-- uses: file_curves
WITH shortlists AS (
    SELECT t.ticker AS target, c.ticker,
        round(sum((t.ratio - c.ratio) ^ 2), 5) AS ssd,
        max(abs(t.mean_close - c.mean_close)) AS price_gap
    FROM file_curves t JOIN file_curves c ON t.r = c.r AND t.ticker <> c.ticker
    GROUP BY t.ticker, c.ticker
    QUALIFY row_number() OVER (PARTITION BY t.ticker ORDER BY ssd, c.ticker) <= 6
)
SELECT *, (row_number() OVER (PARTITION BY target ORDER BY round(price_gap, 8), ssd, ticker))::INT AS rank
FROM shortlists
