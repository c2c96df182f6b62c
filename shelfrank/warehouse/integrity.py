"""Uniqueness, not-null and referential integrity checks on the raw tables. The marts assume these constraints."""

from functools import reduce

from pyspark.sql import DataFrame

from shelfrank.functions.expressions import exprs


def build_integrity_report(
    users: DataFrame, products: DataFrame, events: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return one row per table and check, with counts of checked and failed rows."""
    results = [
        _check_rows("shop_users", users, "user_id"),
        _check_rows("shop_products", products, "product_id"),
    ]
    for table_name, df, key, time_column in (
        ("shop_events", events, "event_id", "event_time"),
        ("shop_orders", orders, "order_id", "purchase_date"),
    ):
        results.append(_check_rows(table_name, df, key, time_column))
        results.append(_check_foreign_keys(table_name, df, "user", users))
        results.append(_check_foreign_keys(table_name, df, "product", products))
    return reduce(DataFrame.union, results).selectExpr("*", "rows_failed = 0 AS passed")


def _check_rows(
    table_name: str, df: DataFrame, key: str, time_column: str | None = None
) -> DataFrame:
    checks = {"repeated_id": f"count(*) - count(DISTINCT {key})"}
    if time_column:
        checks["null_time"] = f"count(*) - count({time_column})"
    return _summarize_checks(table_name, df, "count(*)", checks)


def _check_foreign_keys(
    table_name: str, df: DataFrame, entity: str, parent_df: DataFrame
) -> DataFrame:
    """Count rows with null or orphaned foreign keys. Aggregates by key before the join to avoid skew from hot keys."""
    key = f"{entity}_id"
    key_counts = df.groupBy(key).agg(*exprs("count(*) AS size"))
    parent_keys = parent_df.selectExpr(key, "true AS listed").distinct()
    checks = {
        f"null_{entity}": f"sum(size) FILTER (WHERE {key} IS NULL)",
        f"unknown_{entity}": f"sum(size) FILTER (WHERE {key} IS NOT NULL AND listed IS NULL)",
    }
    return _summarize_checks(
        table_name, key_counts.join(parent_keys, key, "left"), "sum(size)", checks
    )


def _summarize_checks(
    table_name: str, df: DataFrame, total_sql: str, checks: dict[str, str]
) -> DataFrame:
    failure_counts = ", ".join(
        f"'{check}', coalesce({count_sql}, 0)" for check, count_sql in checks.items()
    )
    return (
        df.selectExpr(
            f"coalesce({total_sql}, 0) AS rows_checked",
            f"map({failure_counts}) AS failures",
        )
        .selectExpr("rows_checked", "explode(failures) AS (check_name, rows_failed)")
        .selectExpr(
            f"'{table_name}' AS table_name", "check_name", "rows_checked", "rows_failed"
        )
    )
