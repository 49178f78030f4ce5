-- The target's recommendations after the whole feed.
-- uses: feed_peers
SELECT rank, ticker, ssd, price_gap, trade_date AS last_date
FROM feed_peers JOIN numbered_bars USING (ticker)
WHERE target = 'ZQXV' AND r = 1
