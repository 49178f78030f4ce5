-- Every run of sessions that a ticker missed.
WITH days AS (
    SELECT DISTINCT ticker, trade_date FROM price_bars
), sessions AS (
    SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS session_no
    FROM days
    GROUP BY trade_date
    HAVING 2 * count(*) > (SELECT count(DISTINCT ticker) FROM days)
), missed AS (
    SELECT ticker, trade_date, session_no - row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS run
    FROM (SELECT ticker, min(trade_date) AS first_day FROM days GROUP BY ticker)
    JOIN sessions ON trade_date > first_day
    ANTI JOIN days USING (ticker, trade_date)
), gaps AS (
    SELECT ticker, min(trade_date) AS gap_start, max(trade_date) AS gap_end, count(*)::INT AS n_sessions
    FROM missed
    GROUP BY ticker, run
)
SELECT gaps.*, count(trade_date) = 0 AS is_stale, count(trade_date) < 91 AS in_window
FROM gaps LEFT JOIN days ON days.ticker = gaps.ticker AND trade_date > gap_end
GROUP BY ALL
