-- An answer to every saved entry under its own settings.
-- uses: numbered_bars
WITH entries AS (
    SELECT watch_id, ticker AS target, coalesce(window_len, 90)::BIGINT AS n, coalesce(shortlist_len, 6) AS k
    FROM watch_targets
), usable AS (
    SELECT n, ticker, max(close_price) FILTER (r = n + 1) AS base, avg(close_price) FILTER (r <= n) AS mean_close
    FROM (SELECT DISTINCT n FROM entries WHERE n >= 2) JOIN numbered_bars ON r <= n + 1
    WHERE isfinite(close_price)
    GROUP BY n, ticker
    HAVING count(*) = n + 1 AND base <> 0
), curves AS (
    SELECT n, ticker, r, close_price / base - 1 AS ratio, mean_close
    FROM usable JOIN numbered_bars USING (ticker)
    WHERE r <= n
), shortlists AS (
    SELECT watch_id, c.ticker,
        round(sum((t.ratio - c.ratio) ^ 2), 5) AS ssd,
        round(max(abs(t.mean_close - c.mean_close)), 8) AS price_gap
    FROM entries e
    JOIN curves t ON t.n = e.n AND t.ticker = e.target
    JOIN curves c ON c.n = t.n AND c.r = t.r AND c.ticker <> t.ticker
    GROUP BY watch_id, k, c.ticker
    QUALIFY row_number() OVER (PARTITION BY watch_id ORDER BY ssd, c.ticker) <= k
), lists AS (
    SELECT watch_id, list(ticker ORDER BY price_gap, ssd, ticker)[:10] AS peers FROM shortlists GROUP BY watch_id
)
SELECT watch_id,
    CASE
        WHEN e.n < 2 OR k < 1 THEN 'bad_settings'
        WHEN target IS NULL THEN 'missing_target'
        WHEN u.ticker IS NULL THEN 'no_service'
        ELSE 'ok'
    END AS status,
    coalesce(peers, []) AS peers
FROM entries e
LEFT JOIN usable u ON u.n = e.n AND u.ticker = e.target
LEFT JOIN lists USING (watch_id)
