-- The typed table that loading the price files gives.
-- uses: file_bars
SELECT * FROM file_bars
