-- Current documents with the priced bar that each is about, if any.
-- uses: current_documents, current_bars
SELECT d.*, b.ticker, b.trade_date, (b.open_price + b.close_price) / 2 AS mid
FROM current_documents d
LEFT JOIN (SELECT * FROM current_bars WHERE priced) b
    ON b.ticker || '.csv' = d.doc_type AND strftime(b.trade_date, '%Y-%m-%d') = d.doc.date
