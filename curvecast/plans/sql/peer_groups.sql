-- The groups that mutual recommendations connect.
-- uses: feed_peers
WITH RECURSIVE links AS (
    SELECT p.target AS a, p.ticker AS b
    FROM feed_peers p JOIN feed_peers back ON back.target = p.ticker AND back.ticker = p.target
), reached AS (
    SELECT ticker, ticker AS member FROM return_profiles WHERE r = 1
    UNION
    SELECT ticker, b FROM reached JOIN links ON a = member
)
SELECT ticker, min(member) AS group_ticker, count(*) AS group_size,
    (SELECT count(*) FROM links WHERE a = ticker)::INT AS n_links
FROM reached
GROUP BY ticker
