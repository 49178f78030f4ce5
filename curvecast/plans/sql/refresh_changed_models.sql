-- Full fits before and after the cut-off, compared.
WITH states AS (
    SELECT 'old' AS state, * FROM price_bars WHERE received_at < TIMESTAMP '2025-03-29'
    UNION ALL
    SELECT 'new', * FROM price_bars
), bars AS (
    SELECT * FROM states QUALIFY row_number() OVER (PARTITION BY state, ticker, trade_date ORDER BY bar_id DESC) = 1
), numbered AS (
    SELECT *, row_number() OVER newest_first AS r, lead(close_price) OVER newest_first AS x,
        (open_price + close_price) / 2 AS y
    FROM bars
    WINDOW newest_first AS (PARTITION BY state, ticker ORDER BY trade_date DESC)
), lines AS (
    SELECT state, ticker,
        list({'day': trade_date, 'open': open_price, 'close': close_price} ORDER BY r) AS fitted_on,
        coalesce(
            sum(x * y) FILTER (r BETWEEN 91 AND 180) / nullif(sum(x * x) FILTER (r BETWEEN 91 AND 180), 0), 0
        ) AS weight
    FROM numbered
    WHERE r <= 181 AND isfinite(open_price) AND isfinite(close_price)
    GROUP BY state, ticker
    HAVING count(*) = 181
)
SELECT ticker,
    CASE
        WHEN o.state IS NULL THEN 'added'
        WHEN n.state IS NULL THEN 'removed'
        WHEN o.fitted_on <> n.fitted_on THEN 'refit'
        ELSE 'unchanged'
    END AS action,
    o.weight AS old_weight,
    n.weight AS new_weight
FROM (SELECT * FROM lines WHERE state = 'old') o FULL JOIN (SELECT * FROM lines WHERE state = 'new') n USING (ticker)
