-- Every curve beside the target's.
-- uses: return_profiles
SELECT c.ticker, r, t.trade_date AS target_date, c.trade_date AS ticker_date,
    t.ratio - c.ratio AS diff, t.ratio_norm - c.ratio_norm AS diff_norm
FROM return_profiles t JOIN return_profiles c USING (r)
WHERE t.ticker = 'ZQXV' AND c.ticker <> 'ZQXV'
