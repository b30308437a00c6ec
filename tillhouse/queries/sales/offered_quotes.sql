-- uses: silver_exchange_rates
SELECT base_currency, currency, quoted_on,
    try_cast(regexp_extract(quote,
        '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$', 1) AS DECIMAL(18,6)) AS rate
FROM (
    SELECT base_currency, try_cast(rate_date AS DATE) AS quoted_on,
        unnest(['AED', 'EUR', 'GBP', 'INR', 'JPY']) AS currency,
        unnest([rates_aed, rates_eur, rates_gbp, rates_inr, rates_jpy]) AS quote
    FROM silver_exchange_rates
    WHERE regexp_full_match(rate_date, '\d{4}-\d\d-\d\d') AND rate_date >= '0001'
)
WHERE base_currency IS NOT NULL AND quoted_on IS NOT NULL
