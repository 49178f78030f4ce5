-- The documents that can be exported, with their unique ids.
-- uses: current_documents
SELECT index_name,
    doc_type[:-5] || ':' || doc_no AS doc_key,
    {
        'ticker': doc_type[:-5],
        'date': doc.date,
        'trueprice': if(isfinite(doc.trueprice), doc.trueprice, NULL),
        'predictprice': if(isfinite(doc.predictprice), doc.predictprice, NULL),
        'regressionmodel': doc.regressionmodel
    } AS body
FROM current_documents
WHERE doc IS NOT NULL AND doc_type LIKE '%.csv'
