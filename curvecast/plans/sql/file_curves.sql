-- The return curves of the listed tickers' price files.
-- uses: parsed_lines, listed_tickers
WITH usable AS (
    SELECT ticker,
        max(close_price) FILTER (line_no = 91) AS base,
        avg(close_price) FILTER (line_no <= 90) AS mean_close
    FROM parsed_lines JOIN listed_tickers USING (ticker)
    WHERE line_no BETWEEN 1 AND 91
    GROUP BY ticker
    HAVING count(close_price) = 91 AND base <> 0
)
SELECT ticker, line_no AS r, close_price / base - 1 AS ratio, mean_close
FROM parsed_lines JOIN usable USING (ticker)
WHERE line_no BETWEEN 1 AND 90
