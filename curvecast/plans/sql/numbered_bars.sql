-- Current bars with their recency, the previous bar's prices and the mid price.
-- uses: current_bars
SELECT *,
    (row_number() OVER newest_first)::INT AS r,
    lead(open_price) OVER newest_first AS previous_open,
    lead(close_price) OVER newest_first AS x,
    (open_price + close_price) / 2 AS y
FROM current_bars
WINDOW newest_first AS (PARTITION BY ticker ORDER BY trade_date DESC)
