-- The days on which files and feed disagree.
-- uses: file_bars, current_bars
WITH shared_days AS (
    SELECT ticker, greatest(f.low, b.low) AS low, least(f.high, b.high) AS high
    FROM (SELECT ticker, min(trade_date) AS low, max(trade_date) AS high FROM file_bars GROUP BY ticker) f
    JOIN (SELECT ticker, min(trade_date) AS low, max(trade_date) AS high FROM current_bars GROUP BY ticker) b
        USING (ticker)
), compared AS (
    SELECT ticker, trade_date,
        CASE
            WHEN bar_id IS NULL THEN 'only_file'
            WHEN f.close_price IS NULL THEN 'only_feed'
            WHEN NOT priced OR abs(f.open_price - b.open_price) > 0.00005
                OR abs(f.close_price - b.close_price) > 0.00005 THEN 'differs'
        END AS finding,
        f.close_price AS file_close,
        if(isfinite(b.close_price), b.close_price, NULL) AS feed_close
    FROM file_bars f FULL JOIN current_bars b USING (ticker, trade_date)
)
SELECT compared.*
FROM compared JOIN shared_days USING (ticker)
WHERE finding IS NOT NULL AND trade_date BETWEEN low AND high
