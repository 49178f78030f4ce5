-- The current bars as the lines of price files.
-- uses: numbered_bars
SELECT ticker, r AS line_no, trade_date,
    if(isfinite(open_price), open_price, NULL) AS open_price,
    if(isfinite(high_price), high_price, NULL) AS high_price,
    if(isfinite(low_price), low_price, NULL) AS low_price,
    if(isfinite(close_price), close_price, NULL) AS close_price,
    volume
FROM numbered_bars
