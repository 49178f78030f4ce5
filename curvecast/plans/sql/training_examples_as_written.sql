-- Both periods under the legacy alignment.
-- uses: numbered_bars
SELECT ticker, r, trade_date, if(r <= 90, 'score', 'train') AS split, [close_price] AS features, y AS label
FROM numbered_bars
WHERE (r BETWEEN 2 AND 90 OR r BETWEEN 92 AND 180)
    AND ticker IN (
        SELECT ticker FROM numbered_bars WHERE r BETWEEN 2 AND 181 AND priced GROUP BY 1 HAVING count(*) = 180
    )
