-- The index after all writes, with each key's number of writes.
-- uses: current_documents
SELECT index_name, doc_type, doc_no, write_id, version, doc.*
FROM current_documents
JOIN (SELECT index_name, doc_type, doc_no, count(DISTINCT write_id) AS version FROM index_writes GROUP BY ALL)
    USING (index_name, doc_type, doc_no)
