-- The target's recommendations by the feed.
-- uses: feed_peers
SELECT target, rank, ticker, ssd, price_gap FROM feed_peers WHERE target = 'ZQXV'
