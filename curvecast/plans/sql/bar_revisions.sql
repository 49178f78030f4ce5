-- The bars that were revised or came late.
WITH versions AS (
    SELECT DISTINCT ticker, trade_date, bar_id, received_at, if(isfinite(close_price), close_price, NULL) AS price
    FROM price_bars
), compared AS (
    SELECT *, row_number() OVER bar > 1 AND price IS DISTINCT FROM lag(price) OVER bar AS changed
    FROM versions
    WINDOW bar AS (PARTITION BY ticker, trade_date ORDER BY bar_id)
)
SELECT ticker, trade_date,
    count(*) AS n_versions,
    count(*) FILTER (changed) AS n_close_changes,
    arg_min_null(price, bar_id) AS first_close,
    arg_max_null(price, bar_id) AS last_close,
    (epoch_us(arg_max(received_at, bar_id)) - epoch_us(arg_min(received_at, bar_id))) // 1000000 AS settle_seconds,
    (arg_max(received_at, bar_id)::DATE - trade_date)::INT AS days_late
FROM compared
GROUP BY ticker, trade_date
HAVING n_versions > 1 OR days_late > 0
