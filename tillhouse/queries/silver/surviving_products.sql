-- uses: typed_products
SELECT *, category IS NOT NULL AND sub_category IS NOT NULL AND brand IS NOT NULL AS complete
FROM typed_products
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY seq) = 1
