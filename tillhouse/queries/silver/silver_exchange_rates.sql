-- uses: rate_lines
-- Numbers are quoted before parsing, so that they keep their spelling.
SELECT
    quoted ->> '$.base' AS base_currency,
    quoted ->> '$.date' AS rate_date,
    quoted ->> '$.rates.AED' AS rates_aed,
    quoted ->> '$.rates.EUR' AS rates_eur,
    quoted ->> '$.rates.GBP' AS rates_gbp,
    quoted ->> '$.rates.INR' AS rates_inr,
    quoted ->> '$.rates.JPY' AS rates_jpy,
    seq
FROM (
    SELECT seq, CASE WHEN is_object THEN regexp_replace(json_line, '(":\s*)(-?\d[\d.eE+-]*)', '\1"\2"', 'g') END AS quoted
    FROM rate_lines
)
QUALIFY row_number() OVER (PARTITION BY base_currency, rate_date ORDER BY seq) = 1
