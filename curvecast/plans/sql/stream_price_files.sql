-- Each price file's status after all its lines.
-- uses: parsed_lines
WITH lines AS (
    SELECT *, line_no > 0 AND NOT blank AS counted, counted AND trade_date IS NOT NULL AND priced AS good
    FROM parsed_lines
    WHERE ticker IS NOT NULL
)
SELECT ticker,
    count(*) FILTER (good) AS n_good,
    count(*) FILTER (counted AND NOT good) AS n_bad,
    min(trade_date) FILTER (good) AS first_date,
    max(trade_date) FILTER (good) AS last_date,
    first(close_price ORDER BY trade_date DESC, line_no) FILTER (good) AS last_close
FROM lines
GROUP BY ticker
