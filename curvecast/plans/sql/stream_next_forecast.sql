-- Each ticker's next price after the whole feed.
-- uses: numbered_bars
SELECT ticker, max(trade_date) AS last_date, arg_min(close_price, r) AS last_close,
    coalesce(sum(x * y) FILTER (r <= 90) / nullif(sum(x * x) FILTER (r <= 90), 0), 0) AS weight,
    weight * last_close AS next_price
FROM numbered_bars
WHERE r <= 91 AND priced
GROUP BY ticker
HAVING count(*) = 91
