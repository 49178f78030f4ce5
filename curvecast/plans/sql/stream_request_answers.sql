-- An answer to every request, by the feed.
-- uses: feed_peers, distinct_requests
SELECT request_id,
    CASE
        WHEN q IS NULL THEN 'missing_target'
        WHEN q IN (SELECT ticker FROM return_profiles) THEN 'ok'
        ELSE 'no_service'
    END AS status,
    coalesce(peers, []) AS peers
FROM distinct_requests
LEFT JOIN (SELECT target, list(ticker ORDER BY rank) AS peers FROM feed_peers GROUP BY target) ON target = q
