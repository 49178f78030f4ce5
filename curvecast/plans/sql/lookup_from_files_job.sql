-- An answer by the price files for every listed ticker and every saved target under its own settings.
-- uses: parsed_lines, listed_tickers
WITH questions AS (
    SELECT ticker AS target, 90::BIGINT AS n, 6 AS k FROM listed_tickers
    UNION
    SELECT ticker, coalesce(window_len, 90) AS n, coalesce(shortlist_len, 6) AS k
    FROM watch_targets
    WHERE ticker IS NOT NULL AND n >= 2 AND k >= 1
), closes AS (
    SELECT ticker, line_no AS r, close_price FROM parsed_lines JOIN listed_tickers USING (ticker) WHERE line_no >= 1
), usable AS (
    SELECT n, ticker, max(close_price) FILTER (r = n + 1) AS base, avg(close_price) FILTER (r <= n) AS mean_close
    FROM (SELECT DISTINCT n FROM questions) JOIN closes ON r <= n + 1
    GROUP BY n, ticker
    HAVING count(close_price) = n + 1 AND base <> 0
), curves AS (
    SELECT n, ticker, r, close_price / base - 1 AS ratio, mean_close FROM usable JOIN closes USING (ticker) WHERE r <= n
), shortlists AS (
    SELECT target, q.n, k, c.ticker,
        round(sum((t.ratio - c.ratio) ^ 2), 5) AS ssd,
        round(max(abs(t.mean_close - c.mean_close)), 8) AS price_gap
    FROM questions q
    JOIN curves t ON t.n = q.n AND t.ticker = q.target
    JOIN curves c ON c.n = t.n AND c.r = t.r AND c.ticker <> t.ticker
    GROUP BY target, q.n, k, c.ticker
    QUALIFY row_number() OVER (PARTITION BY target, q.n, k ORDER BY ssd, c.ticker) <= k
), lists AS (
    SELECT target, n, k, list(ticker ORDER BY price_gap, ssd, ticker)[:10] AS peers FROM shortlists GROUP BY ALL
)
SELECT target, n::INT AS window_len, k AS shortlist_len,
    CASE
        WHEN target NOT IN (FROM listed_tickers) THEN 'unknown_target'
        WHEN base IS NULL THEN 'no_service'
        ELSE 'ok'
    END AS status,
    coalesce(peers, []) AS peers
FROM questions
LEFT JOIN (SELECT n, ticker AS target, base FROM usable) USING (n, target)
LEFT JOIN lists USING (target, n, k)
