-- Each ticker's published error after both streams.
-- uses: matched_documents
SELECT index_name, ticker, count(*) AS n_docs, sqrt(avg((doc.predictprice - mid) ^ 2)) AS rmse,
    max(abs(doc.predictprice - mid)) AS max_error, max(trade_date) AS last_date
FROM matched_documents
WHERE mid IS NOT NULL AND isfinite(doc.predictprice)
GROUP BY ALL
