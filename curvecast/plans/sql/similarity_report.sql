-- The five measures against the target.
-- uses: curve_pairs
SELECT * FROM curve_pairs WHERE target = 'ZQXV'
