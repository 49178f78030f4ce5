-- Both periods as labelled rows.
-- uses: weighted_examples
SELECT ticker, r, trade_date, if(r <= 90, 'score', 'train') AS split, [previous_open, x] AS features, y AS label
FROM weighted_examples
