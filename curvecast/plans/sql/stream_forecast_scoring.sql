-- Every bar version scored by its price file's line.
-- uses: parsed_lines
WITH examples AS (
    SELECT ticker, line_no BETWEEN 91 AND 180 AS trained, (open_price + close_price) / 2 AS y,
        lead(close_price) OVER (PARTITION BY ticker ORDER BY line_no) AS x
    FROM parsed_lines
    WHERE line_no BETWEEN 1 AND 181 AND priced
), lines AS (
    SELECT ticker, coalesce(sum(x * y) FILTER (trained) / nullif(sum(x * x) FILTER (trained), 0), 0) AS weight
    FROM examples
    GROUP BY ticker
    HAVING count(*) = 181
)
SELECT DISTINCT bar_id, ticker, trade_date,
    CASE WHEN weight IS NULL THEN 'no_model' WHEN isfinite(close_price) THEN 'ok' ELSE 'bad_price' END AS status,
    if(status = 'ok', weight * close_price, NULL) AS next_price
FROM price_bars LEFT JOIN lines USING (ticker)
