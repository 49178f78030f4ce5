-- Every finding on a current bar.
-- uses: current_bars
WITH bars AS (
    SELECT *, priced AND open_price > 0 AND close_price > 0 AS positive FROM current_bars
), flagged AS (
    SELECT *,
        lag(if(positive, close_price, NULL) IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY trade_date)
            AS previous_close
    FROM bars
), findings AS (
    SELECT ticker, trade_date,
        unnest([
            CASE WHEN NOT positive THEN 'bad_price' END,
            CASE WHEN positive AND (
                isfinite(high_price) AND (high_price < open_price OR high_price < close_price)
                OR isfinite(low_price) AND (low_price > open_price OR low_price > close_price)
            ) THEN 'bad_range' END,
            CASE WHEN positive AND (close_price > 1.5 * previous_close OR close_price < 0.6 * previous_close)
                THEN 'jump' END
        ]) AS finding,
        bar_id, previous_close
    FROM flagged
)
SELECT * FROM findings WHERE finding IS NOT NULL
