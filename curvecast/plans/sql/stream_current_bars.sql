-- The current bars after the whole feed.
-- uses: current_bars
SELECT ticker, trade_date, bar_id, open_price, close_price, volume FROM current_bars
