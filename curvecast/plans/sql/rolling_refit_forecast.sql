-- Every bar's forecast by the line of the 90 examples before it.
-- uses: numbered_bars
SELECT ticker, trade_date,
    coalesce(sum(x * y) OVER training / nullif(sum(x * x) OVER training, 0), 0) AS weight,
    y AS trueprice,
    weight * x AS predictprice
FROM numbered_bars
WINDOW training AS (PARTITION BY ticker ORDER BY r ROWS BETWEEN 1 FOLLOWING AND 90 FOLLOWING)
QUALIFY sum(priced::INT) OVER (PARTITION BY ticker ORDER BY r ROWS BETWEEN CURRENT ROW AND 91 FOLLOWING) = 92
