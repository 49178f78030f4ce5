-- How often the next request named a recommended ticker.
-- uses: feed_peers, distinct_requests
WITH steps AS (
    SELECT q, lead(q) OVER visit AS next_q,
        lead(requested_at) OVER visit <= requested_at + INTERVAL 1800 SECOND AS soon
    FROM distinct_requests
    WHERE visitor_id IS NOT NULL
    WINDOW visit AS (PARTITION BY visitor_id ORDER BY requested_at, request_id)
)
SELECT q AS target, count(*) AS n_answered, count(p.ticker) FILTER (soon) AS n_followed,
    n_followed / n_answered AS follow_rate
FROM steps LEFT JOIN feed_peers p ON p.target = q AND p.ticker = next_q
WHERE q IN (SELECT ticker FROM return_profiles)
GROUP BY q
