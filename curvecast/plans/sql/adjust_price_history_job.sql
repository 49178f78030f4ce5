-- Every bar times the multipliers of all later actions up to its ticker's last bar.
-- uses: current_bars, current_actions
WITH priced AS (
    SELECT *,
        (SELECT arg_max(close_price, trade_date) FROM current_bars b
         WHERE b.ticker = a.ticker AND trade_date < ex_date AND isfinite(close_price) AND close_price > 0) AS price
    FROM current_actions a
    WHERE ex_date <= (SELECT max(trade_date) FROM current_bars b WHERE b.ticker = a.ticker)
), factors AS (
    SELECT b.ticker, trade_date, coalesce(product(split_by), 1) AS split_factor,
        coalesce(product(1 - cash_amount / price)
            FILTER (kind = 'dividend' AND 0 < cash_amount AND cash_amount < price), 1) AS dividend_factor
    FROM current_bars b LEFT JOIN priced a ON a.ticker = b.ticker AND ex_date > trade_date
    GROUP BY ALL
), adjusted AS (
    SELECT *, list_transform(
        [open_price, high_price, low_price, close_price],
        lambda p: if(isfinite(p * split_factor * dividend_factor), p * split_factor * dividend_factor, NULL)
    ) AS prices
    FROM factors JOIN current_bars USING (ticker, trade_date)
)
SELECT ticker, trade_date, split_factor, dividend_factor, prices[1] AS adj_open, prices[2] AS adj_high,
    prices[3] AS adj_low, prices[4] AS adj_close, volume / split_factor AS adj_volume
FROM adjusted
