-- The faults of every ticker's documents.
-- uses: matched_documents
SELECT index_name, doc_type,
    count(*) AS n_docs,
    count(*) FILTER (mid IS NULL) AS n_unmatched,
    count(mid) FILTER (
        doc.trueprice IS NULL OR NOT isfinite(doc.trueprice) OR abs(doc.trueprice - mid) > 0.00001
    ) AS n_wrong_truth,
    count(*) FILTER (doc.predictprice IS NULL OR NOT isfinite(doc.predictprice)) AS n_bad_prediction,
    count(DISTINCT doc.regressionmodel) AS n_models,
    count(DISTINCT written_at::DATE) AS n_write_days
FROM matched_documents
GROUP BY ALL
