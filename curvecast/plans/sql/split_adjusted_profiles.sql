-- Return curves from closes times the multipliers of all later splits up to the newest bar.
-- uses: numbered_bars, current_actions
WITH usable AS (
    SELECT ticker, max(trade_date) AS newest
    FROM numbered_bars
    WHERE r <= 91 AND isfinite(close_price) AND (r < 91 OR close_price <> 0)
    GROUP BY ticker
    HAVING count(*) = 91
), adjusted AS (
    SELECT b.ticker, r, trade_date, coalesce(product(split_by), 1) AS split_factor,
        close_price * split_factor AS adj_close
    FROM numbered_bars b JOIN usable USING (ticker)
    LEFT JOIN current_actions a ON a.ticker = b.ticker AND ex_date > trade_date AND ex_date <= newest
    WHERE r <= 91
    GROUP BY b.ticker, r, trade_date, close_price
), ratios AS (
    SELECT *, adj_close / arg_max(adj_close, r) OVER (PARTITION BY ticker) - 1 AS ratio FROM adjusted QUALIFY r <= 90
)
SELECT *,
    if(max(ratio) OVER own - min(ratio) OVER own < 1e-12, 0,
        (ratio - min(ratio) OVER own) / (max(ratio) OVER own - min(ratio) OVER own)) AS ratio_norm,
    avg(adj_close) OVER own AS mean_close
FROM ratios
WINDOW own AS (PARTITION BY ticker)
