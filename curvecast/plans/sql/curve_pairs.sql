-- All five measures for every ordered pair of tickers.
-- uses: return_profiles
SELECT t.ticker AS target, c.ticker,
    round(sum((t.ratio - c.ratio) ^ 2), 5) AS ssd,
    round(sum((t.ratio_norm - c.ratio_norm) ^ 2), 5) AS ssd_norm,
    round(var_samp(t.ratio - c.ratio), 5) AS diff_var,
    round(var_samp(t.ratio_norm - c.ratio_norm), 5) AS diff_var_norm,
    max(abs(t.mean_close - c.mean_close)) AS price_gap
FROM return_profiles t JOIN return_profiles c ON t.r = c.r AND t.ticker <> c.ticker
GROUP BY t.ticker, c.ticker
