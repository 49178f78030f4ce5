-- The file bars with the feed's current bars laid over them.
-- uses: file_bars, current_bars
SELECT ticker, trade_date,
    if(bar_id IS NULL, f.open_price, b.open_price) AS open_price,
    if(bar_id IS NULL, f.close_price, b.close_price) AS close_price,
    bar_id,
    CASE WHEN bar_id IS NULL THEN 'file' WHEN f.close_price IS NULL THEN 'inserted' ELSE 'replaced' END AS origin
FROM file_bars f FULL JOIN current_bars b USING (ticker, trade_date)
