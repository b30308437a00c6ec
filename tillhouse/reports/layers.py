"""SQL reconciliation of each retail source across the layers of a table store."""

from pyspark.sql import DataFrame

from tillhouse.plans.feeds import RETAIL_FEEDS
from tillhouse.sources.tables import Store

_GOLD_TABLES = {
    "orders": "fact_orders",
    "products": "dim_products",
    "customers": "dim_customers",
}

SOURCE_RECONCILIATION_SQL = """
SELECT '{source}' AS source_name,
    max_by(status, execution_time) AS load_status,
    sum(records_processed) AS logged_rows,
    (SELECT count(*) FROM bronze_{source}) AS bronze_rows,
    (SELECT count(*) FROM silver_{source}) AS silver_rows,
    (SELECT count(*) FROM reject_{source}) AS rejected_rows,
    (SELECT reject_reason FROM reject_{source} GROUP BY reject_reason ORDER BY count(*) DESC, reject_reason LIMIT 1)
        AS top_reject_reason,
    bigint({gold_rows}) AS gold_rows,
    (SELECT max(watermark_value) FROM control_source_marks WHERE source_name = '{source}') AS mark,
    (SELECT max_by(status, start_time) FROM control_run_audit) AS run_status
FROM control_load_log
WHERE source_name = '{source}'
"""


def reconcile_sources(store: Store) -> DataFrame:
    """Report each source's load log summary, layer row counts, top reject reason, watermark and latest run status."""

    def build_source_query(source: str) -> str:
        gold_count_sql = (
            f"(SELECT count(*) FROM gold_{_GOLD_TABLES[source]})"
            if source in _GOLD_TABLES
            else "NULL"
        )
        return SOURCE_RECONCILIATION_SQL.format(source=source, gold_rows=gold_count_sql)

    return store.sql("UNION ALL".join(map(build_source_query, RETAIL_FEEDS)))
