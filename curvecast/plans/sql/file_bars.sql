-- The first good line of every ticker and date.
-- uses: parsed_lines
SELECT ticker, trade_date, open_price, close_price
FROM parsed_lines
WHERE ticker IS NOT NULL AND line_no > 0 AND trade_date IS NOT NULL AND priced
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY line_no) = 1
