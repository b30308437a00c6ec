"""End-to-end pipeline tests starting from landing files. All names and contact details are synthetic."""

from dataclasses import replace
from datetime import date

import pytest

from tests.support import write_landing_file, collect_sorted_rows, parse_utc
from tillhouse import Run, cli
from tillhouse.plans import audit, checks, control, marks, silver
from tillhouse.plans.control import Configuration
from tillhouse.plans.feeds import CUSTOMERS, ORDERS, PRODUCTS, RETAIL_FEEDS, Field
from tillhouse.sources.datasets import read_table

JULY = Run("july", parse_utc("2025-07-01"))
AUGUST = Run("august", parse_utc("2025-08-01"))


def land_csv(landing, feed, name, *lines):
    write_landing_file(
        landing,
        f"landing/{feed.name}/{name}.csv",
        "\n".join([",".join(feed.columns), *lines]),
    )


def land_first_delivery(landing):
    land_csv(
        landing,
        ORDERS,
        "b",
        "1,7,1,2025-06-01,2,10.00,S1",
        "1,7,1,2025-06-01,9,10.00,S1",
        "2,8,1,2025-06-01,1,5.00,S1",
        "3,7,2,2025-06-02,1,100.00,S1",
        "4,7,1,2025-06-02,-5,1.00,S1",
    )
    land_csv(landing, PRODUCTS, "b", "1,Lamp,Home,Light,Acme,4.00")
    land_csv(
        landing,
        CUSTOMERS,
        "b",
        "7,A,B,a@shop.example,1,Avon,North,2025-05-01",
        "8,C,D,c@shop.example,2,Avon,North,2025-05-02",
    )
    write_landing_file(
        landing,
        "landing/exchange_rates/b.json",
        '{"base": "USD", "rates": {"EUR": 0.90}}\n\n{"base": "USD"}',
    )


def land_second_delivery(landing):
    land_csv(
        landing,
        ORDERS,
        "a",
        "1,7,1,2025-06-01,5,10.00,S1",
        "5,7,1,2025-06-01,1,1.00,S1",
    )
    land_csv(landing, PRODUCTS, "a", "2,Ball,Toys,Outdoor,Acme,1.00")
    land_csv(
        landing,
        CUSTOMERS,
        "a",
        "7,A,B,a@shop.example,1,Brill,North,2025-07-10",
        "8,C,D,,2,Cley,North,2025-07-11",
    )


def get_customer_watermark(store):
    return marks.get_watermark(control.table(store, "source_marks").read(), "customers")


def test_cli_runs_pipeline_and_checks_new_store(store, landing, capsys):
    assert cli.main(["check", "--store", store.root]) == 1
    land_first_delivery(landing)
    assert cli.main(["run", "--store", store.root, "--landing", landing.root]) == 0
    assert cli.main(["check", "--store", store.root]) == 0
    capsys.readouterr()
    assert (
        cli.main(
            ["sql", "--store", store.root, "SELECT sum(sales_amount) FROM fact_orders"]
        )
        == 0
    )
    assert "25.00" in capsys.readouterr().out
    query = "SELECT reject_reason, (SELECT max(status) FROM control_run_audit) FROM reject_orders"
    assert cli.main(["sql", "--store", store.root, query]) == 0
    assert "|quantity <= 0|SUCCESS" in capsys.readouterr().out
    assert (
        cli.main(["tables", "--store", store.root, "--output", f"{landing.root}/out"])
        == 0
    )
    assert store.spark.read.parquet(f"{landing.root}/out").count() == 18


def test_cli_resumes_stream_from_store_checkpoint(store, datasets):
    command = [
        "query",
        "stream_orders_gate",
        "--data",
        datasets["awkward"],
        "--store",
        store.root,
    ]
    assert cli.main(command) == 0 and cli.main(command) == 0
    raw_orders_df = read_table(store.spark, datasets["awkward"], "raw_orders")
    assert silver.read_outcomes(store, "order_records").count() == raw_orders_df.count()


def test_cli_replaces_configuration(store, datasets):
    assert (
        cli.main(["setup", "--store", store.root, "--config", datasets["awkward"]]) == 0
    )
    assert len(Configuration.stored(store).active_sources()) == 8
    assert cli.main(["setup", "--store", store.root, "--replace"]) == 0
    assert Configuration.stored(store) == Configuration.retail()


def test_default_configuration_matches_retail_feeds():
    assert {
        name: Configuration.retail().feed(name) for name in RETAIL_FEEDS
    } == RETAIL_FEEDS


def test_schema_registry_overrides_source_of_built_in_column():
    config = Configuration.from_entries(
        schema_registry=[("orders", "OrderNo", "bigint", "order_id")]
    )
    assert config.feed("orders").fields == (
        Field("order_id", "bigint", "OrderNo"),
        *ORDERS.fields[1:],
    )


def test_repeated_setup_preserves_watermarks_and_logs(spark, store):
    control.set_up(store, Configuration.retail())
    latest_change_df = spark.sql(
        "SELECT TIMESTAMP '2025-01-01 00:00:00.000001Z' AS changed"
    )
    marks.advance_watermarks(
        control.table(store, "source_marks"),
        {"customers": (latest_change_df, "changed")},
    )
    audit.log_run(store, JULY, "job", JULY.at, "SUCCESS", 1, None)
    before = {
        name: collect_sorted_rows(control.table(store, name).read())
        for name in control.SCHEMAS
    }
    control.set_up(store, Configuration.retail())
    assert {
        name: collect_sorted_rows(control.table(store, name).read())
        for name in control.SCHEMAS
    } == before
    assert get_customer_watermark(store) == parse_utc("2025-01-01 00:00:00.000001")


def test_error_logging_is_idempotent(spark, store, datasets):
    load_log_df = read_table(spark, datasets["awkward"], "load_log")
    error_log = control.table(store, "error_log")
    audit.log_errors(error_log, load_log_df.filter("run_id < 10"))
    logged_errors = collect_sorted_rows(audit.log_errors(error_log, load_log_df))
    assert (
        len(logged_errors) == load_log_df.distinct().filter("status = 'FAILED'").count()
    )
    assert (
        collect_sorted_rows(audit.log_errors(error_log, load_log_df)) == logged_errors
    )


def test_all_checks_run_despite_failures_and_report_raises(spark):
    fact_df = spark.sql(
        "SELECT *, DATE '2025-01-01' order_date, 'a' category, 'b' sub_category, 'c' brand, 'd' state "
        "FROM VALUES (1, NULL, 5), (1, 'Avon', 0), (1, 'Avon', -1), (2, 'Avon', 1) AS t (order_id, city, sales_amount)"
    )
    report = checks.run_checks(
        spark, lambda layer, name: fact_df.limit(0) if name == "products" else fact_df
    )
    assert len(report.results) == 14
    assert {
        result.check_no: result.observed
        for result in report.results
        if not result.passed
    } == {2: 0, 6: 0, 12: 1, 13: 1, 14: 2}
    with pytest.raises(checks.ChecksFailed, match="no_duplicates on fact_orders"):
        report.raise_on_failure()
