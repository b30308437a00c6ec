"""Acceptance checks on a run's output tables."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.plans import gold
from tillhouse.plans.feeds import RETAIL_FEEDS
from tillhouse.run import in_parallel
from tillhouse.sources.literals import create_literal_df

REQUIRED_NON_EMPTY_TABLES = (
    *((layer, name) for layer in ("bronze", "silver") for name in RETAIL_FEEDS),
    *((gold.LAYER, name) for name in ("fact_orders", "dim_customers", "dim_products")),
)
REPORTING_COLUMNS = ("order_date", *gold.PRODUCT_COLUMNS, *gold.ADDRESS_COLUMNS)


class ChecksFailed(UserWarning):
    """One or more checks failed. Raised to stop a job, or issued as a warning if the job continues."""


class Result(NamedTuple):
    check_no: int
    check_name: str
    table_name: str
    observed: int
    passed: bool


@dataclass(frozen=True)
class Report:
    results: list[Result]

    @property
    def passed(self) -> bool:
        return all(result.passed for result in self.results)

    def failures(self) -> str:
        failed = (result for result in self.results if not result.passed)
        return "; ".join(
            f"{result.check_name} on {result.table_name} observed {result.observed}"
            for result in failed
        )

    def raise_on_failure(self) -> None:
        if not self.passed:
            raise ChecksFailed(self.failures())

    def as_frame(self, spark: SparkSession) -> DataFrame:
        schema = "check_no int, check_name string, table_name string, observed bigint, passed boolean"
        return create_literal_df(spark, self.results, schema)


def rows_with_nulls(fact: DataFrame) -> DataFrame:
    """Return the fact rows with a null date, product or address column, which reports by those columns would miss."""
    return fact.filter(
        F.greatest(*(F.col(name).isNull() for name in REPORTING_COLUMNS))
    )


def repeated_orders(fact: DataFrame) -> DataFrame:
    return fact.groupBy("order_id").count().filter(F.col("count") > 1)


def rows_without_value(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("sales_amount") <= 0)


FACT_CHECKS = {
    "no_nulls": rows_with_nulls,
    "no_duplicates": repeated_orders,
    "positive_sales": rows_without_value,
}


def run_checks(
    spark: SparkSession, read_table: Callable[[str, str], DataFrame]
) -> Report:
    """Run all checks, reading tables with `read_table(layer, name)`, such as `Store.read`.

    Every check runs even if another fails. A missing table is treated as empty.
    """
    checks = [
        ("not_empty", layer, name, None) for layer, name in REQUIRED_NON_EMPTY_TABLES
    ]
    checks += [
        (check, gold.LAYER, "fact_orders", find_violations)
        for check, find_violations in FACT_CHECKS.items()
    ]

    def run_check(check_no: int) -> Result:
        check, layer, name, find_violations = checks[check_no - 1]
        try:
            df = read_table(layer, name)
            observed = (find_violations(df) if find_violations else df).count()
        except FileNotFoundError:
            observed = 0
        label = name if layer == gold.LAYER else f"{layer}_{name}"
        return Result(
            check_no,
            check,
            label,
            observed,
            observed == 0 if find_violations else observed > 0,
        )

    return Report(in_parallel(spark, run_check, range(1, len(checks) + 1)))
