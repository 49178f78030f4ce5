-- The faults of every file.
-- uses: parsed_lines
WITH lines AS (
    SELECT *, if(line_no > 0, trade_date, NULL) AS day,
        lag(if(line_no > 0, trade_date, NULL) IGNORE NULLS) OVER (PARTITION BY file_name ORDER BY line_no) AS day_above
    FROM parsed_lines
)
SELECT file_name,
    bool_or(line_no = 0 AND lower(trim(date_text, ' ')) IN ('date', chr(65279) || 'date')) AS has_header,
    count(*) FILTER (line_no > 0) AS n_lines,
    count(*) FILTER (line_no > 0 AND blank) AS n_blank,
    count(*) FILTER (line_no > 0 AND NOT blank AND trade_date IS NULL) AS n_bad_date,
    count(*) FILTER (line_no > 0 AND NOT blank AND NOT priced) AS n_bad_price,
    count(day) - count(DISTINCT day) AS n_repeated,
    count(*) FILTER (day > day_above) AS n_out_of_order,
    max(day) AS newest_date
FROM lines
GROUP BY file_name
