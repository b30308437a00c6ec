-- uses: offered_quotes
WITH usable AS (
    SELECT * FROM offered_quotes WHERE rate > 0
), days AS (
    SELECT base_currency, currency,
        unnest(generate_series(min(quoted_on), (SELECT max(quoted_on) FROM offered_quotes), INTERVAL 1 DAY))::DATE AS rate_date
    FROM usable
    GROUP BY base_currency, currency
)
SELECT d.base_currency, d.currency, d.rate_date, q.rate, q.quoted_on
FROM days d
ASOF JOIN usable q ON q.base_currency = d.base_currency AND q.currency = d.currency AND d.rate_date >= q.quoted_on
