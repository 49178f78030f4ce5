-- Every listed ticker's recommendations among the listed tickers.
-- uses: curve_pairs, listed_tickers
WITH shortlists AS (
    SELECT target, ticker, ssd, price_gap
    FROM curve_pairs
    WHERE target IN (SELECT ticker FROM listed_tickers) AND ticker IN (SELECT ticker FROM listed_tickers)
    QUALIFY row_number() OVER (PARTITION BY target ORDER BY ssd, ticker) <= 6
)
SELECT target,
    (row_number() OVER (PARTITION BY target ORDER BY round(price_gap, 8), ssd, ticker))::INT AS rank,
    ticker, ssd, price_gap
FROM shortlists
