-- The index after publishing the linear forecast over it.
-- uses: current_documents, export_forecast_files
WITH fresh AS (
    SELECT 'forecasts' AS index_name, ticker || '.csv' AS doc_type, line_no AS doc_no,
        strftime(trade_date, '%Y-%m-%d') AS date, trueprice, predictprice, 'lrm' AS regressionmodel
    FROM export_forecast_files
)
SELECT fresh.*, if(write_id IS NULL, 'inserted', 'replaced') AS action
FROM fresh LEFT JOIN current_documents USING (index_name, doc_type, doc_no)
UNION ALL
SELECT index_name, doc_type, doc_no, doc.*, 'kept'
FROM current_documents ANTI JOIN fresh USING (index_name, doc_type, doc_no)
