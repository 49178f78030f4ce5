-- The target's recommendations by the price files.
-- uses: file_peers
SELECT target, rank, ticker, ssd, price_gap FROM file_peers WHERE target = 'ZQXV'
