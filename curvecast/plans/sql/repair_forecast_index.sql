-- Every current document with what a repair does to it.
-- uses: current_documents, current_bars
WITH dated AS (
    SELECT *,
        CASE
            WHEN NOT coalesce(isfinite(doc.predictprice), false) OR regexp_matches(doc.date, '^0000|0000$') THEN NULL
            WHEN regexp_full_match(doc.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(doc.date, '%Y-%m-%d')
            WHEN regexp_full_match(doc.date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(doc.date, '%m/%d/%Y')
        END::DATE AS day
    FROM current_documents
), judged AS (
    SELECT index_name, doc_type, doc_no, doc, day, (open_price + close_price) / 2 AS mid,
        coalesce(isfinite(mid), false) AND NOT coalesce(abs(doc.trueprice - mid) <= 0.00001, false) AS is_off,
        day IS NOT NULL AND write_id = max(write_id) OVER (PARTITION BY index_name, doc_type, day) AS stays
    FROM dated LEFT JOIN current_bars ON doc_type = ticker || '.csv' AND day = trade_date
)
SELECT index_name, doc_type, doc_no,
    CASE
        WHEN day IS NULL THEN 'unusable'
        WHEN NOT stays THEN 'repeated'
        WHEN is_off OR doc.date <> day::VARCHAR THEN 'updated'
        ELSE 'kept'
    END AS action,
    if(stays, day::VARCHAR, NULL) AS date,
    if(stays, if(is_off, mid, doc.trueprice), NULL) AS trueprice,
    if(stays, doc.predictprice, NULL) AS predictprice,
    if(stays, doc.regressionmodel, NULL) AS regressionmodel
FROM judged
