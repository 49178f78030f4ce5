-- The version of every bar that is in force.
SELECT *, coalesce(isfinite(open_price) AND isfinite(close_price), false) AS priced
FROM price_bars
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY bar_id DESC) = 1
