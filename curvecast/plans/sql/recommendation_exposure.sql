-- How often each ticker is recommended, shown and asked for.
-- uses: feed_peers, distinct_requests
SELECT ticker,
    (SELECT count(*) FROM feed_peers p WHERE p.ticker = t.ticker) AS n_targets,
    (
        SELECT count(*) FROM feed_peers p JOIN feed_peers back ON back.target = p.ticker AND back.ticker = p.target
        WHERE p.ticker = t.ticker
    ) AS n_mutual,
    (SELECT count(*) FROM feed_peers p JOIN distinct_requests ON q = p.target WHERE p.ticker = t.ticker) AS n_shown,
    (SELECT count(*) FROM distinct_requests WHERE q = t.ticker) AS n_asked
FROM return_profiles t
WHERE r = 1
