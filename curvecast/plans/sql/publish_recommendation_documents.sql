-- One document per recommendation by the price files.
-- uses: file_peers
SELECT 'predictvalue' AS index_name, target || ':' || rank AS doc_key, target, rank, ticker,
    if(isfinite(ssd), ssd, NULL) AS ssd, if(isfinite(price_gap), price_gap, NULL) AS price_gap
FROM file_peers
