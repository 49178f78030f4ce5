-- The lines of the requested tickers' recommendation files.
-- uses: feed_peers
SELECT target, rank AS line_no, ticker FROM feed_peers WHERE target IN (SELECT q FROM rec_requests)
