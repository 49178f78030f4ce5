-- Every ticker's line and its errors.
-- uses: weighted_examples
SELECT ticker,
    min(trade_date) AS train_start,
    max(trade_date) FILTER (r > 90) AS train_end,
    weight,
    sqrt(avg((weight * x - y) ^ 2) FILTER (r > 90)) AS train_rmse,
    sqrt(avg((weight * x - y) ^ 2) FILTER (r <= 90)) AS test_rmse
FROM weighted_examples
GROUP BY ticker, weight
