"""Expressions that use only built-in Spark functions, so that no Python runs on the executors.

The complex helpers in `convert`, `csv_text` and `json_text` take and return SQL strings for `selectExpr` or `F.expr`.
The schema registry stores custom parsing logic in the same form, and a SQL expression reaches Spark in one call
where the `Column` API would need hundreds.
"""
