-- An answer to every request, by the price files.
-- uses: distinct_requests, file_peers
SELECT request_id, q,
    CASE
        WHEN q IS NULL THEN 'missing_target'
        WHEN q NOT IN (SELECT ticker FROM listed_tickers) THEN 'unknown_target'
        WHEN q NOT IN (SELECT ticker FROM file_curves) THEN 'no_service'
        ELSE 'ok'
    END AS status,
    coalesce(peers, []) AS peers
FROM distinct_requests
LEFT JOIN (SELECT target, list(ticker ORDER BY rank) AS peers FROM file_peers GROUP BY target) ON target = q
