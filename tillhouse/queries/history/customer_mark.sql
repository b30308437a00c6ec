SELECT max(watermark_value) AS mark FROM source_marks WHERE source_name = 'customers'
