-- The published documents that the linear forecast does not overwrite.
-- uses: current_documents, export_forecast_files
WITH fresh AS (
    SELECT 'forecasts' AS index_name, ticker || '.csv' AS doc_type, line_no AS doc_no
    FROM export_forecast_files
)
SELECT index_name, doc_type, doc_no,
    if(doc_type IN (SELECT doc_type FROM fresh), 'outside_forecast', 'no_forecast') AS reason, doc.*
FROM current_documents ANTI JOIN fresh USING (index_name, doc_type, doc_no)
WHERE index_name IN (SELECT index_name FROM fresh)
