-- uses: delivered_values
SELECT DISTINCT source_name, seq, column_name, raw_text
FROM delivered_values
WHERE raw_text != '' AND converted IS NULL
