-- Requests per hour, status and listed symbol.
-- uses: listed_tickers, distinct_requests
SELECT requested_at::DATE AS request_date, hour(requested_at)::INT AS request_hour,
    CASE WHEN q IS NULL THEN 'missing_target' WHEN l.ticker IS NULL THEN 'unknown_target' ELSE 'listed' END AS status,
    coalesce(l.ticker, '') AS ticker,
    count(*) AS n_requests
FROM distinct_requests LEFT JOIN listed_tickers l ON l.ticker = q
GROUP BY ALL
