-- The last write of every document.
SELECT *
FROM index_writes
QUALIFY row_number() OVER (PARTITION BY index_name, doc_type, doc_no ORDER BY write_id DESC) = 1
