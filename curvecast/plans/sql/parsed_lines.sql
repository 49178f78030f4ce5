-- Every file line with its date, open and close, each null unless it is well-formed.
WITH fields AS (
    SELECT *,
        split_part(line_text, ',', 1) AS date_text,
        list_transform(
            [split_part(line_text, ',', 2), split_part(line_text, ',', 5)],
            lambda t: CASE
                WHEN regexp_full_match(t, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                    AND isfinite(try_cast(t AS DOUBLE))
                THEN try_cast(t AS DOUBLE)
            END
        ) AS prices
    FROM price_lines
)
SELECT file_name, line_no, line_text, date_text,
    CASE WHEN file_name LIKE '%.csv' THEN left(file_name, length(file_name) - 4) END AS ticker,
    trim(line_text, ' ') = '' AS blank,
    CASE
        WHEN regexp_full_match(date_text, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *') AND date_text NOT LIKE '%0000-%'
        THEN try_cast(date_text AS DATE)
    END AS trade_date,
    prices[1] AS open_price,
    prices[2] AS close_price,
    prices[1] IS NOT NULL AND prices[2] IS NOT NULL AS priced
FROM fields
