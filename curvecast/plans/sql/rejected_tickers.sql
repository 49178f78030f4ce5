-- The listed tickers that each job must skip.
-- uses: parsed_lines, listed_tickers
WITH needs AS (
    SELECT ticker, unnest(['forecast', 'recommend']) AS job, unnest([181, 91]) AS depth FROM listed_tickers
), checked AS (
    SELECT n.ticker, job,
        min(line_no) FILTER (line_no <= depth AND if(job = 'forecast', NOT priced, close_price IS NULL)) AS first_bad,
        CASE
            WHEN count(line_no) = 0 THEN 'no_data'
            WHEN count(*) FILTER (line_no <= depth) < depth THEN 'short_history'
            WHEN first_bad IS NOT NULL THEN 'bad_price'
            WHEN job = 'recommend' AND bool_or(line_no = 91 AND close_price = 0) THEN 'zero_base'
        END AS reason
    FROM needs n LEFT JOIN parsed_lines p ON p.ticker = n.ticker AND line_no > 0
    GROUP BY n.ticker, job, depth
)
SELECT ticker, job, reason, if(reason = 'bad_price', first_bad, NULL) AS first_bad_line
FROM checked
WHERE reason IS NOT NULL
