-- Each ticker's writes in batches of 180.
WITH numbered AS (
    SELECT *, ((row_number() OVER (PARTITION BY index_name, doc_type ORDER BY write_id) - 1) // 180)::INT AS batch_no
    FROM (SELECT DISTINCT index_name, doc_type, doc_no, write_id FROM index_writes)
)
SELECT index_name, doc_type, batch_no,
    count(*)::INT AS n_writes,
    count(DISTINCT doc_no)::INT AS n_docs,
    min(write_id) AS first_write_id,
    max(write_id) AS last_write_id
FROM numbered
GROUP BY ALL
