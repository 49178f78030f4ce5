-- Every ticker's six recommendations by the feed.
-- uses: curve_pairs
WITH shortlists AS (
    SELECT target, ticker, ssd, price_gap
    FROM curve_pairs
    QUALIFY row_number() OVER (PARTITION BY target ORDER BY ssd, ticker) <= 6
)
SELECT *, (row_number() OVER (PARTITION BY target ORDER BY round(price_gap, 8), ssd, ticker))::INT AS rank
FROM shortlists
