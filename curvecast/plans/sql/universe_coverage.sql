-- What the list, the files and the feed have for each symbol.
-- uses: parsed_lines
WITH counts AS (
    SELECT ticker, coalesce(l.n, 0) AS times_listed, coalesce(f.n, 0) AS n_file_lines, coalesce(b.n, 0) AS n_feed_dates
    FROM (
        SELECT split_part(line_text, ',', 1) AS ticker, count(*) AS n FROM ticker_lines WHERE ticker <> '' GROUP BY 1
    ) l
    FULL JOIN (
        SELECT ticker, count(*) FILTER (line_no > 0) AS n FROM parsed_lines WHERE ticker IS NOT NULL GROUP BY 1
    ) f USING (ticker)
    FULL JOIN (SELECT ticker, count(DISTINCT trade_date) AS n FROM price_bars GROUP BY 1) b USING (ticker)
)
SELECT *,
    CASE
        WHEN times_listed = 0 THEN 'unlisted'
        WHEN n_file_lines = 0 AND n_feed_dates = 0 THEN 'no_data'
        WHEN n_feed_dates = 0 THEN 'file_only'
        WHEN n_file_lines = 0 THEN 'feed_only'
        ELSE 'covered'
    END AS status
FROM counts
