-- Pairs by comparing all tickers, and trades by going from each exit to the next possible entry.
-- uses: numbered_bars
WITH RECURSIVE bars AS (
    SELECT ticker, r, trade_date, close_price AS c, c / max(c) FILTER (r = 181) OVER own AS formed,
        c / max(c) FILTER (r = 91) OVER own AS traded
    FROM numbered_bars
    WHERE r <= 181 AND isfinite(close_price) AND close_price > 0
    WINDOW own AS (PARTITION BY ticker)
    QUALIFY count(*) OVER own = 181
), choices AS (
    SELECT a.ticker AS own, b.ticker AS other, round(fsum((a.formed - b.formed) ^ 2) FILTER (r > 90), 5) AS ssd,
        stddev_samp(a.formed - b.formed) FILTER (r > 90) AS sd
    FROM bars a JOIN bars b USING (r)
    WHERE r <= 180 AND a.ticker <> b.ticker
    GROUP BY own, other
    HAVING bool_and(r > 91 OR a.trade_date = b.trade_date)
    QUALIFY row_number() OVER (PARTITION BY own ORDER BY ssd, other) = 1
), pairs AS (
    SELECT least(own, other) AS ticker_a, greatest(own, other) AS ticker_b, min(ssd) AS ssd, min(sd) AS sd
    FROM choices
    GROUP BY ALL
), days AS MATERIALIZED (
    SELECT pairs.*, a.r, a.trade_date, a.c AS close_a, b.c AS close_b, a.traded - b.traded AS spread
    FROM pairs JOIN bars a ON a.ticker = ticker_a JOIN bars b ON b.ticker = ticker_b AND b.r = a.r
    WHERE a.r <= 90
), possible AS MATERIALIZED (
    SELECT ticker_a, ticker_b, e.trade_date AS entry_date, x.trade_date AS exit_date,
        if(e.spread > 0, ticker_b, ticker_a) AS long_ticker,
        abs(x.spread) <= 1e-9 OR sign(x.spread) <> sign(e.spread) AS converged, e.ssd, e.sd,
        sign(e.spread) * (x.close_b / e.close_b - x.close_a / e.close_a) AS profit
    FROM days e JOIN days x USING (ticker_a, ticker_b)
    WHERE abs(e.spread) - 2 * e.sd > 1e-9 AND x.r < e.r AND (converged OR x.r = 1)
    QUALIFY x.r = max(x.r) OVER (PARTITION BY ticker_a, ticker_b, e.r)
), made AS (
    (SELECT * FROM possible QUALIFY entry_date = min(entry_date) OVER (PARTITION BY ticker_a, ticker_b))
    UNION ALL
    (
        SELECT p.* FROM possible p JOIN made m USING (ticker_a, ticker_b)
        WHERE p.entry_date > m.exit_date
        QUALIFY p.entry_date = min(p.entry_date) OVER (PARTITION BY ticker_a, ticker_b)
    )
)
SELECT * FROM made
