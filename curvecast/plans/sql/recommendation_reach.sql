-- Rings of recommendations around the target.
-- uses: feed_peers
WITH RECURSIVE links AS (
    SELECT target AS a, ticker AS b FROM feed_peers UNION SELECT ticker, target FROM feed_peers
), rings AS (
    SELECT ticker, 0 AS hops, NULL::VARCHAR AS via, [ticker] AS seen
    FROM return_profiles
    WHERE ticker = 'ZQXV' AND r = 1
    UNION ALL
    SELECT b, hops + 1, min(a), any_value(seen) || list(b) OVER ()
    FROM rings JOIN links ON a = ticker
    WHERE NOT list_contains(seen, b)
    GROUP BY b, hops
)
SELECT ticker, hops, via FROM rings
