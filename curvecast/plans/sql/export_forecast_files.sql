-- The linear forecast of the last 90 bars, oldest first.
-- uses: weighted_examples
SELECT ticker, 91 - r AS line_no, trade_date, y AS trueprice, weight * x AS predictprice
FROM weighted_examples
WHERE r <= 90
