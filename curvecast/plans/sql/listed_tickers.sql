-- The symbols of the ticker list.
SELECT DISTINCT split_part(line_text, ',', 1) AS ticker
FROM ticker_lines
WHERE split_part(line_text, ',', 1) <> ''
