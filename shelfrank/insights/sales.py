"""Sales and catalog reports: orders, revenue, products by category and campaign summaries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfrank.functions.expressions import all_not_null, exprs
from shelfrank.operators.ranking import add_row_numbers
from shelfrank.training.interactions import PAIR_KEYS

_PURCHASE_DAY = "CAST(purchase_date AS DATE) AS purchase_day"


def purchases(events: DataFrame) -> DataFrame:
    """Return distinct purchases from staged events as event_id, user_id, product_id and purchase_date."""
    purchase_events = events.filter("event_type = 'purchase'")
    return purchase_events.selectExpr(
        "event_id", *PAIR_KEYS, "event_timestamp AS purchase_date"
    ).distinct()


def orders_from_purchases(events: DataFrame, products: DataFrame) -> DataFrame:
    """Build one order per purchase of a catalog product, at catalog price, numbered from 1 by event_id."""
    priced_purchases = purchases(events).join(
        products.select("product_id", "price"), "product_id"
    )
    orders, _ = add_row_numbers(priced_purchases, ["event_id"], "order_id", first=1)
    return orders.select("order_id", "event_id", *PAIR_KEYS, "price", "purchase_date")


def reconcile(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Return daily counts of orders, purchase events, and matches on user, product and timestamp.

    Uses a union and aggregation instead of a join, so m orders matching n events produce one row rather than m * n.
    """
    distinct_orders = orders.select("order_id", *PAIR_KEYS, "purchase_date").distinct()
    return (
        distinct_orders.unionByName(purchases(events), allowMissingColumns=True)
        .filter("purchase_date IS NOT NULL")
        .groupBy(*PAIR_KEYS, "purchase_date")
        .agg(*exprs("count(order_id) AS orders", "count(event_id) AS events"))
        .groupBy(expr(_PURCHASE_DAY))
        .agg(
            *exprs(
                "sum(orders) AS order_count",
                "sum(events) AS event_count",
                f"sum(IF({all_not_null(*PAIR_KEYS)}, least(orders, events), 0)) AS matched_count",
            )
        )
        .selectExpr(
            "*",
            "order_count - matched_count AS orders_only",
            "event_count - matched_count AS events_only",
        )
    )


def daily_revenue(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate orders, buyers, units and revenue by day and category. Units and revenue exclude invalid orders."""
    # Spark sorts NaN above infinity, so the upper bound rules out both.
    is_valid = "quantity > 0 AND price >= 0 AND price < double('Infinity')"
    return (
        orders.distinct()
        .join(products.select("product_id", "category"), "product_id", "left")
        .groupBy(expr(_PURCHASE_DAY), "category")
        .agg(
            *exprs(
                "count(*) AS order_count",
                "count(DISTINCT user_id) AS buyer_count",
                f"count(*) - count_if({is_valid}) AS invalid_orders",
                f"sum(IF({is_valid}, quantity, 0)) AS units",
                f"sum(IF({is_valid}, quantity * price, 0)) AS revenue",
            )
        )
    )


def product_ids_by_category(products: DataFrame) -> DataFrame:
    """Return each category's product ids as an ascending, comma-separated list, bounded by the catalog size."""
    ids_expr = (
        "array_join(CAST(sort_array(collect_list(product_id)) AS ARRAY<STRING>), ',')"
    )
    return products.groupBy("category").agg(
        *exprs("count(*) AS product_count", f"{ids_expr} AS product_ids")
    )


def campaign_summary(marketing: DataFrame) -> DataFrame:
    """Aggregate placements and discounts by campaign and channel. Valid discounts are in [0, 1]."""
    valid_discount = "IF(discount BETWEEN 0 AND 1, discount, NULL)"
    return marketing.groupBy("campaign", "channel").agg(
        *exprs(
            "count(*) AS placement_count",
            f"count(*) - count({valid_discount}) AS invalid_discounts",
            f"avg({valid_discount}) AS mean_discount",
            f"max({valid_discount}) AS max_discount",
        )
    )
