-- Published errors by model and month, with subtotals.
-- uses: matched_documents
WITH errors AS (
    SELECT coalesce(doc.regressionmodel, 'unknown') AS name, strftime(trade_date, '%Y-%m') AS period,
        doc.predictprice - mid AS e, mid
    FROM matched_documents
    WHERE index_name = 'forecasts' AND isfinite(doc.predictprice) AND isfinite(mid) AND mid > 0
)
SELECT CASE WHEN name IS NULL THEN 'total' WHEN period IS NULL THEN 'model' ELSE 'month' END AS level,
    coalesce(name, 'all') AS model, coalesce(period, 'all') AS month,
    count(*) AS n_docs, sqrt(avg(e * e)) AS rmse, avg(abs(e) / mid) AS mape, avg(e / mid) AS bias
FROM errors
GROUP BY ROLLUP (name, period)
HAVING count(*) > 0
