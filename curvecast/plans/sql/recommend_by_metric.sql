-- Each watched ticker's closest six under each measure.
-- uses: curve_pairs
WITH scores AS (
    SELECT target, ticker,
        unnest(['ssd', 'ssd_norm', 'diff_var', 'diff_var_norm']) AS metric,
        unnest([ssd, ssd_norm, diff_var, diff_var_norm]) AS score
    FROM curve_pairs
    WHERE target IN (SELECT ticker FROM watch_targets)
)
SELECT target, metric, (row_number() OVER (PARTITION BY target, metric ORDER BY score, ticker))::INT AS rank,
    ticker, score
FROM scores
QUALIFY rank <= 6
