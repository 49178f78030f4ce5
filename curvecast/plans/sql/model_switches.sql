-- Which winner followed which.
WITH runs AS (
    SELECT DISTINCT index_name, doc_type, write_id, doc.regressionmodel AS from_model
    FROM index_writes
    WHERE doc_no = 1 AND doc.regressionmodel IS NOT NULL
), pairs AS (
    SELECT *, lead(from_model) OVER (PARTITION BY index_name, doc_type ORDER BY write_id) AS to_model FROM runs
)
SELECT index_name, from_model, to_model, count(*) AS n_pairs, count(DISTINCT doc_type) AS n_tickers,
    count(*) / sum(count(*)) OVER (PARTITION BY index_name, from_model) AS share
FROM pairs
WHERE to_model IS NOT NULL
GROUP BY index_name, from_model, to_model
