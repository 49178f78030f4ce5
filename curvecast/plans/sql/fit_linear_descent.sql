-- Gradient descent, step by step over the examples.
-- uses: weighted_examples
WITH RECURSIVE descent AS (
    SELECT ticker, weight AS exact_weight, list({'x': x, 'y': y}) AS examples, 0 AS t, 0::DOUBLE AS w,
        NULL::VARCHAR AS status
    FROM weighted_examples
    WHERE r > 90
    GROUP BY ticker, weight
    UNION ALL
    SELECT ticker, exact_weight, examples, t + 1, next_w,
        CASE
            WHEN NOT isfinite(next_w) OR abs(next_w) > 1e300 THEN 'diverged'
            WHEN t >= 1 AND abs(next_w - w) < 0.001 * greatest(abs(next_w), 1) THEN 'converged'
            WHEN t + 1 = 100000 THEN 'max_steps'
        END
    FROM (
        SELECT *,
            w - 0.001 / sqrt(t + 1) * list_avg(list_transform(examples, lambda e: e.x * (w * e.x - e.y))) AS next_w
        FROM descent
        WHERE status IS NULL
    )
)
SELECT ticker, status, if(status = 'diverged', NULL, t) AS n_steps, if(status = 'diverged', NULL, w) AS weight,
    exact_weight
FROM descent
WHERE status IS NOT NULL
