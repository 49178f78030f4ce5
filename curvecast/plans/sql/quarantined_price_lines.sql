-- The lines that are neither ignored nor loaded.
-- uses: parsed_lines
SELECT file_name, line_no, line_text,
    CASE
        WHEN trade_date IS NULL THEN 'bad_date'
        WHEN NOT priced THEN 'bad_price'
        WHEN line_no > min(line_no) OVER (PARTITION BY ticker, trade_date, priced) THEN 'repeated_date'
    END AS reason
FROM parsed_lines
WHERE ticker IS NOT NULL AND line_no > 0 AND NOT blank
QUALIFY reason IS NOT NULL
