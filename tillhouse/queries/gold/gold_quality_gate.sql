-- uses: fact_orders, rule_verdicts
WITH broken AS (
    SELECT source_name, seq, min(rule_id) AS rule_id FROM rule_verdicts WHERE violated GROUP BY source_name, seq
)
SELECT f.order_id, f.order_date, f.sales_amount,
    bo.rule_id AS order_rule_id, bp.rule_id AS product_rule_id, bc.rule_id AS customer_rule_id
FROM fact_orders f
JOIN silver_orders o ON o.order_id = f.order_id
JOIN silver_products p ON p.product_id = f.product_id
JOIN silver_customers c ON c.customer_id = f.customer_id
LEFT JOIN broken bo ON bo.source_name = 'orders' AND bo.seq = o.seq
LEFT JOIN broken bp ON bp.source_name = 'products' AND bp.seq = p.seq
LEFT JOIN broken bc ON bc.source_name = 'customers' AND bc.seq = c.seq
WHERE coalesce(bo.rule_id, bp.rule_id, bc.rule_id) IS NOT NULL
