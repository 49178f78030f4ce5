-- Every move between usable closes beside the splits that fall between them.
-- uses: current_bars, current_actions
WITH moves AS (
    SELECT ticker, trade_date, lag(trade_date) OVER own AS day_before, close_price / lag(close_price) OVER own AS move
    FROM current_bars
    WHERE isfinite(close_price) AND close_price > 0
    WINDOW own AS (PARTITION BY ticker ORDER BY trade_date)
), explained AS (
    SELECT m.ticker, trade_date, count(split_by)::INT AS n_splits, move, coalesce(product(split_by), 1) AS expected_move
    FROM moves m LEFT JOIN current_actions a ON a.ticker = m.ticker AND ex_date > day_before AND ex_date <= trade_date
    GROUP BY m.ticker, trade_date, move
)
SELECT *,
    CASE
        WHEN n_splits = 0 THEN 'unannounced'
        WHEN round(move / expected_move, 8) BETWEEN 0.8 AND 1.25 THEN 'consistent'
        WHEN round(move, 8) NOT BETWEEN 0.6 AND 1.5 THEN 'wrong_ratio'
        ELSE 'no_jump'
    END AS finding
FROM explained
WHERE n_splits > 0 OR round(move, 8) NOT BETWEEN 0.6 AND 1.5
