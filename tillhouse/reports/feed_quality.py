"""Data quality reports for the raw feeds. Each report takes a mapping of feed name to raw DataFrame."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tillhouse.functions import convert
from tillhouse.functions.names import quoted, text_literal
from tillhouse.functions.times import utc_date
from tillhouse.operators.dedupe import union_by_name
from tillhouse.operators.joins import lookup
from tillhouse.plans import cleaning
from tillhouse.plans.control import as_rule
from tillhouse.plans.feeds import PRICE_TYPE, RETAIL_FEEDS
from tillhouse.reports.estimates import SKETCH_BITS
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.scratch import materialize

# Data types used by the silver tables of the retail feeds.
REGISTRY_TYPES = ("string", "int", "bigint", PRICE_TYPE, "date", "timestamp")


def rule_violation_counts(
    raw_dfs: Mapping[str, DataFrame], rules: Sequence[Row]
) -> DataFrame:
    """Count the raw rows violating each configured rule independently. Inapplicable rules are marked `skipped`."""
    spark = next(iter(raw_dfs.values())).sparkSession
    label_schema = (
        "rule_id bigint, table_name string, column_name string, rule_name string"
    )
    metric_dfs, skipped_rules = [], list(rules)
    for name, raw_df in raw_dfs.items():
        feed_rules = [rule for rule in rules if rule.table_name == name]
        feed = RETAIL_FEEDS[name].with_rules(*map(as_rule, feed_rules))
        typed_df = cleaning.cast_records(raw_df, feed)
        checks = {
            rule: check
            for rule in feed_rules
            if (check := cleaning.bind_rule(as_rule(rule), typed_df, feed))
        }
        skipped_rules = [rule for rule in skipped_rules if rule not in checks]
        metric_specs = [
            {
                "rule_id": f"{rule.rule_id}L",
                **_to_sql_literals(
                    table_name=name,
                    column_name=rule.column_name,
                    rule_name=rule.rule_name,
                    status="applied",
                ),
                "violations": f"count_if({check.violated})",
                "undecided": f"count_if(({check.violated}) IS NULL)",
            }
            for rule, check in checks.items()
        ]
        metric_dfs += _aggregate_metrics(typed_df, metric_specs)
    skipped_rows = [(*rule[:4], "skipped") for rule in skipped_rules]
    return union_by_name(
        [
            create_literal_df(
                spark,
                skipped_rows,
                f"{label_schema}, status string, violations bigint, undecided bigint",
            ),
            *metric_dfs,
        ]
    )


def registry_conformance(
    raw_dfs: Mapping[str, DataFrame], registry: Sequence[Row]
) -> DataFrame:
    """Compare raw columns with the schema registry, and count values that fail to cast to their registered type."""
    spark = next(iter(raw_dfs.values())).sparkSession
    metric_dfs, schema_issues = [], []
    for name, raw_df in raw_dfs.items():
        actual_columns = _business_columns(raw_df)
        expected_fields = list(
            dict.fromkeys(entry[1:3] for entry in registry if entry.source_name == name)
        )
        schema_issues += [
            (name, column, None, "unregistered")
            for column in actual_columns
            if column not in dict(expected_fields)
        ]
        metric_specs = []
        for column, data_type in expected_fields:
            if column not in actual_columns:
                schema_issues.append((name, column, data_type, "missing"))
            elif data_type not in REGISTRY_TYPES:
                schema_issues.append((name, column, data_type, "unknown_type"))
            else:
                failures_sql = (
                    f"count_if({convert.fails_to_convert(quoted(column), data_type)})"
                )
                labels = _to_sql_literals(
                    source_name=name, column_name=column, expected_datatype=data_type
                )
                metric_specs.append(
                    {
                        **labels,
                        "status": f"if({failures_sql} > 0, 'mismatch', 'ok')",
                        "failed_values": failures_sql,
                    }
                )
        metric_dfs += _aggregate_metrics(raw_df, metric_specs)
    schema = "source_name string, column_name string, expected_datatype string, status string, failed_values bigint"
    return union_by_name([create_literal_df(spark, schema_issues, schema), *metric_dfs])


def cast_failures(raw_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return every raw value that becomes null when cast, once per record."""

    def find_cast_failures(name: str) -> DataFrame:
        typed_fields = [
            field
            for field in RETAIL_FEEDS[name].fields
            if field.data_type not in ("string", None)
        ]
        failure_exprs = [
            f"if({convert.fails_to_convert(field.name, field.data_type)}, {field.name}, NULL) AS {field.name}"
            for field in typed_fields
        ]
        wide_df = raw_dfs[name].selectExpr(
            f"{text_literal(name)} AS source_name", "seq", *failure_exprs
        )
        return wide_df.unpivot(
            ["source_name", "seq"], None, "column_name", "raw_text"
        ).filter("raw_text IS NOT NULL")

    return union_by_name(map(find_cast_failures, raw_dfs)).distinct()


def duplicate_keys(raw_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return keys with multiple rows. Multiple records indicate a resend; multiple variants indicate a conflict."""

    def find_duplicates(name: str) -> DataFrame:
        feed = RETAIL_FEEDS[name]
        (key,) = (field for field in feed.fields if field.name in feed.keys)
        keyed_df = raw_dfs[name].selectExpr(
            f"bigint({convert.from_text(key.name, key.data_type)}) AS key_value",
            "seq",
            *(
                f"{convert.empty_as_null(column)} AS {column}"
                for column in feed.columns
                if column != key.name
            ),
        )
        variant_columns = [column for column in keyed_df.columns if column != "seq"]
        # Most keys are unique. Find duplicates using only the key column, so few full rows need comparing.
        duplicate_keys_df = keyed_df.groupBy("key_value").count().filter("count > 1")
        records_df = (
            lookup(keyed_df, duplicate_keys_df, ["key_value"], "left_semi")
            .groupBy(*keyed_df.columns)
            .count()
        )
        variants_df = records_df.groupBy(*variant_columns).agg(
            F.sum("count").alias("rows"),
            F.count("*").alias("records"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
        return variants_df.groupBy(F.lit(name).alias("source_name"), "key_value").agg(
            F.sum("rows").alias("row_count"),
            F.sum("records").alias("record_count"),
            F.count("*").alias("variant_count"),
            F.min("first_seq").alias("first_seq"),
            F.max("last_seq").alias("last_seq"),
        )

    return union_by_name(map(find_duplicates, raw_dfs))


def column_profile(raw_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Profile the null count, value lengths and approximate distinct count of each raw business column."""

    def build_metric_spec(name: str, column: str) -> dict[str, str]:
        value_sql = convert.empty_as_null(quoted(column))
        return {
            **_to_sql_literals(source_name=name, column_name=column),
            "row_count": "count(*)",
            "null_count": f"count(*) - count({value_sql})",
            "min_length": f"min(length({value_sql}))",
            "max_length": f"max(length({value_sql}))",
            "distinct_estimate": f"hll_sketch_estimate(hll_sketch_agg({value_sql}, {SKETCH_BITS}))",
        }

    return union_by_name(
        metric_df
        for name, raw_df in raw_dfs.items()
        for metric_df in _aggregate_metrics(
            raw_df,
            [build_metric_spec(name, column) for column in _business_columns(raw_df)],
        )
    )


def delivery_anomalies(
    raw_dfs: Mapping[str, DataFrame], baseline_weeks: int = 4, factor: int = 3
) -> DataFrame:
    """Return days when a feed's data is missing or its volume is more than `factor` times below or above baseline.

    The baseline is the range of record counts over the last `baseline_weeks` non-anomalous occurrences of the same
    weekday. A feed that is normally idle on weekends is therefore not flagged, and an outage is reported for its full
    duration. Each feed is evaluated from `baseline_weeks` after its first delivery to the last delivery of any feed.
    """
    landings_df = union_by_name(
        raw_df.select(
            F.lit(name).alias("source_name"), utc_date("landed_at").alias("day")
        )
        for name, raw_df in raw_dfs.items()
    )
    daily_df = materialize(landings_df.groupBy("source_name", "day").count())
    max_date = F.lit(daily_df.agg(F.max("day")).first()[0]).cast("date")
    next_landing_date = F.lead("day").over(
        Window.partitionBy("source_name").orderBy("day")
    )
    by_weekday_df = (
        daily_df.withColumn(
            "quiet_until", F.coalesce(F.date_sub(next_landing_date, 1), max_date)
        )
        .withColumn("landing_date", F.explode(F.sequence("day", "quiet_until")))
        .withColumn("records", F.expr("if(landing_date = day, count, 0)"))
        .groupBy("source_name", F.dayofweek("landing_date"))
        .agg(
            F.sort_array(F.collect_list(F.struct("landing_date", "records"))).alias(
                "days"
            )
        )
    )

    def evaluate_day(acc: Column, day: Column) -> Column:
        baseline = acc["usual"]
        anomalies = acc["found"]
        record_count = day["records"]
        baseline_min = F.array_min(baseline).alias("usual_min")
        baseline_max = F.array_max(baseline).alias("usual_max")
        is_low = record_count * factor < baseline_min
        is_high = (baseline_max > 0) & (record_count > baseline_max * factor)
        anomaly = (
            F.when(is_high, "high")
            .when(record_count == 0, "missing")
            .otherwise("low")
            .alias("anomaly")
        )
        anomaly_row = F.struct(
            day["landing_date"].alias("landing_date"),
            record_count.alias("records"),
            baseline_min,
            baseline_max,
            anomaly,
        )
        with_anomaly = acc.withField("found", F.array_append(anomalies, anomaly_row))
        with_new_baseline = acc.withField(
            "usual", F.slice(F.array_prepend(baseline, record_count), 1, baseline_weeks)
        )
        return F.when(
            (F.size(baseline) == baseline_weeks) & (is_low | is_high), with_anomaly
        ).otherwise(with_new_baseline)

    anomaly_schema = "struct<landing_date: date, records: bigint, usual_min: bigint, usual_max: bigint, anomaly: string>"
    initial_state = F.struct(F.array(), F.array()).cast(
        f"struct<usual: array<bigint>, found: array<{anomaly_schema}>>"
    )
    return by_weekday_df.select(
        "source_name",
        F.inline(F.aggregate("days", initial_state, evaluate_day)["found"]),
    )


def _business_columns(raw_df: DataFrame) -> list[str]:
    metadata_columns = {field.name for field in cleaning.DELIVERY_FIELDS}
    return [
        name
        for name in raw_df.columns
        if name not in metadata_columns and not name.startswith("_")
    ]


def _to_sql_literals(**values: str) -> dict[str, str]:
    return {name: text_literal(value) for name, value in values.items()}


def _aggregate_metrics(
    df: DataFrame, metric_specs: list[dict[str, str]]
) -> list[DataFrame]:
    """Compute one row per spec in a single global aggregation. Specs map column names to SQL literals or aggregates."""
    structs = [
        "struct(" + ", ".join(f"{sql} AS {name}" for name, sql in spec.items()) + ")"
        for spec in metric_specs
    ]
    return (
        [
            df.selectExpr(f"array({', '.join(structs)}) AS lines").selectExpr(
                "inline(lines)"
            )
        ]
        if metric_specs
        else []
    )
