-- The target's recommendations on each of its days.
-- uses: past_curves
WITH periods AS (
    SELECT *, lead(trade_date, 1, DATE 'infinity') OVER (PARTITION BY ticker ORDER BY trade_date) AS next_date
    FROM past_curves
), shortlists AS (
    SELECT t.trade_date AS as_of, c.ticker, round(list_distance(t.ratios, c.ratios) ^ 2, 5) AS ssd,
        abs(t.mean_close - c.mean_close) AS price_gap
    FROM past_curves t JOIN periods c ON c.trade_date <= t.trade_date AND t.trade_date < c.next_date
    WHERE t.ticker = 'ZQXV' AND c.ticker <> 'ZQXV' AND t.ratios IS NOT NULL AND c.ratios IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY as_of ORDER BY ssd, c.ticker) <= 6
), lists AS (
    SELECT *, dense_rank() OVER (ORDER BY as_of) AS day_no FROM shortlists
)
SELECT as_of, (row_number() OVER (PARTITION BY as_of ORDER BY round(price_gap, 8), ssd, ticker))::INT AS rank,
    ticker, ssd, price_gap,
    NOT EXISTS (SELECT 1 FROM lists p WHERE p.ticker = l.ticker AND p.day_no = l.day_no - 1) AS is_new
FROM lists l
