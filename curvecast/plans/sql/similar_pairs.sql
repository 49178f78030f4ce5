-- The pairs whose curves nearly coincide.
-- uses: curve_pairs
SELECT target AS ticker_a, ticker AS ticker_b, ssd, price_gap FROM curve_pairs WHERE target < ticker AND ssd <= 0.02
