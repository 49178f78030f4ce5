-- The three feature choices, solved by the normal equations.
-- uses: weighted_examples
WITH sums AS (
    SELECT ticker, fsum(previous_open * previous_open) AS oo, fsum(previous_open * x) AS oc, fsum(x * x) AS cc,
        fsum(previous_open * y) AS oy, fsum(x * y) AS cy,
        -- The same system in the close and the day's move, which is far better conditioned.
        fsum((previous_open - x) ^ 2) AS mm, fsum((previous_open - x) * x) AS mc, fsum((previous_open - x) * y) AS my
    FROM weighted_examples
    WHERE r > 90
    GROUP BY ticker
), solved AS (
    SELECT ticker, coalesce(oy / nullif(oo, 0), 0) AS open_alone, coalesce(cy / nullif(cc, 0), 0) AS close_alone,
        oc * oc >= (1 - 1e-9) * oo * cc AS collinear, cc = 0 AS no_close,
        (my * cc - cy * mc) / nullif(mm * cc - mc * mc, 0) AS on_move,
        (cy * mm - my * mc) / nullif(mm * cc - mc * mc, 0) AS on_close
    FROM sums
), weights AS (
    SELECT ticker,
        unnest(['close', 'open', 'open_close']) AS feature_set,
        unnest([0, open_alone, if(no_close, open_alone, if(collinear, 0, on_move))]) AS w_open,
        unnest([close_alone, 0, if(collinear, close_alone, on_close - on_move)]) AS w_close
    FROM solved
)
SELECT weights.*,
    sqrt(avg((w_open * previous_open + w_close * x - y) ^ 2) FILTER (r > 90)) AS train_rmse,
    sqrt(avg((w_open * previous_open + w_close * x - y) ^ 2) FILTER (r <= 90)) AS test_rmse
FROM weights JOIN weighted_examples USING (ticker)
GROUP BY ALL
