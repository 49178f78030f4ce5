-- Each ticker's curve after the whole feed.
-- uses: return_profiles
SELECT ticker, base.trade_date AS base_date, max(p.trade_date) AS last_date, mean_close,
    list(ratio ORDER BY p.trade_date) AS ratios
FROM return_profiles p JOIN numbered_bars base USING (ticker)
WHERE base.r = 91
GROUP BY ALL
