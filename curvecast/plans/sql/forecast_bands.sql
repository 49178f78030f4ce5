-- The linear forecast inside its error band.
-- uses: weighted_examples
WITH widths AS (
    SELECT ticker, list_sort(list(abs(weight * x - y)))[81] AS h FROM weighted_examples WHERE r > 90 GROUP BY ticker
)
SELECT ticker, trade_date, y AS trueprice, weight * x AS predictprice,
    weight * x - h AS band_low, weight * x + h AS band_high,
    CASE WHEN y - band_high > 1e-9 THEN 'above' WHEN band_low - y > 1e-9 THEN 'below' ELSE 'inside' END AS side
FROM weighted_examples JOIN widths USING (ticker)
WHERE r <= 90
