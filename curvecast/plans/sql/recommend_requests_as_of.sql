-- Each day's answers from the rows received before it.
-- uses: distinct_requests
WITH asked AS (
    SELECT requested_at::DATE AS request_date, q AS target, count(*) AS n_requests FROM distinct_requests GROUP BY ALL
), known AS (
    SELECT request_date, ticker, trade_date, arg_max_null(if(isfinite(close_price), close_price, NULL), bar_id) AS price
    FROM (SELECT DISTINCT request_date FROM asked) JOIN price_bars ON received_at < request_date
    GROUP BY ALL
), series AS (
    SELECT request_date, ticker, list(price ORDER BY trade_date DESC)[:91] AS closes FROM known GROUP BY ALL
), curves AS MATERIALIZED (
    SELECT request_date, ticker, list_avg(closes[:90]) AS mean_close,
        list_transform(closes[:90], lambda c: c / closes[91] - 1) AS ratios
    FROM series
    WHERE list_count(closes) = 91 AND closes[91] <> 0
), targets AS (
    SELECT asked.*, ratios, mean_close
    FROM asked JOIN curves ON curves.request_date = asked.request_date AND ticker = target
), shortlists AS (
    SELECT request_date, target, ticker, round(list_distance(t.ratios, c.ratios) ^ 2, 5) AS ssd,
        round(abs(t.mean_close - c.mean_close), 8) AS price_gap
    FROM targets t JOIN curves c USING (request_date)
    WHERE ticker <> target
    QUALIFY row_number() OVER (PARTITION BY request_date, target ORDER BY ssd, ticker) <= 6
)
SELECT request_date, target, n_requests,
    coalesce(list(ticker ORDER BY price_gap, ssd, ticker) FILTER (ticker IS NOT NULL), []) AS peers
FROM targets LEFT JOIN shortlists USING (request_date, target)
GROUP BY ALL
