-- uses: daily_sales_summary, offered_quotes
SELECT d.order_date, d.currency, d.total_revenue AS revenue_usd, q.rate, q.quoted_on,
    round(d.total_revenue * q.rate, 2)::DECIMAL(33,2) AS revenue
FROM (SELECT *, unnest(['AED', 'EUR', 'GBP', 'INR', 'JPY']) AS currency FROM daily_sales_summary) d
ASOF LEFT JOIN (SELECT * FROM offered_quotes WHERE rate > 0 AND base_currency = 'USD') q
    ON q.currency = d.currency AND d.order_date >= q.quoted_on
