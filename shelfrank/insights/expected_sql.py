"""Reference DuckDB SQL for the exact (non-approximate) reports, used by the tests to compute expected results."""

COUNTRY_CATEGORY_AFFINITY = """
SELECT country, category, count(*) AS event_count, count(DISTINCT user_id) AS user_count,
       count(*) / sum(count(*)) OVER (PARTITION BY country) AS country_share,
       country_share / (sum(count(*)) OVER (PARTITION BY category) / sum(count(*)) OVER ()) AS lift
FROM shop_events JOIN shop_users USING (user_id) JOIN shop_products USING (product_id)
WHERE country IS NOT NULL AND category IS NOT NULL GROUP BY country, category
"""


def _next_stage(previous_stage: str, event_type: str) -> str:
    return f"""SELECT user_id, product_id, min(event_time) AS reached
    FROM {previous_stage} p JOIN shop_events USING (user_id, product_id)
    WHERE event_type = '{event_type}' AND event_time >= p.reached GROUP BY ALL"""


CATEGORY_FUNNEL = f"""
WITH views AS (
    SELECT user_id, product_id, min(event_time) AS reached FROM shop_events
    WHERE event_type = 'view' AND user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
), clicks AS ({_next_stage("views", "click")}
), carts AS ({_next_stage("clicks", "add_to_cart")}
), purchases AS ({_next_stage("carts", "purchase")})
SELECT category, count(*) AS viewed, count(clicks.reached) AS clicked, count(carts.reached) AS carted,
       count(purchases.reached) AS purchased, purchased / viewed AS conversion
FROM views LEFT JOIN clicks USING (user_id, product_id) LEFT JOIN carts USING (user_id, product_id)
LEFT JOIN purchases USING (user_id, product_id) LEFT JOIN shop_products USING (product_id)
GROUP BY category
"""

ABANDONED_CARTS = """
SELECT user_id, product_id, event_time AS added_at, coalesce(stock > 0, false) AS in_stock
FROM shop_events LEFT JOIN shop_products USING (product_id)
WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_time <= TIMESTAMP '2024-01-31'
  AND event_type IN ('add_to_cart', 'remove_from_cart', 'purchase')
QUALIFY row_number() OVER (PARTITION BY user_id, product_id ORDER BY event_time DESC, event_id DESC) = 1
    AND event_type = 'add_to_cart' AND event_time <= TIMESTAMP '2024-01-30'
"""

SESSION_SUMMARY = """
SELECT session_id, user_id, count(DISTINCT event_id) AS event_count, count(DISTINCT product_id) AS product_count,
       count(DISTINCT event_id) FILTER (event_type = 'purchase') AS purchase_count,
       min(event_time) AS started_at, max(event_time) AS ended_at,
       list(device ORDER BY event_time NULLS LAST, event_id)[1] AS first_device
FROM shop_events WHERE session_id <> '' GROUP BY session_id, user_id
"""

ORDERS_FROM_PURCHASES = """
SELECT DISTINCT dense_rank() OVER (ORDER BY event_id) AS order_id, event_id, user_id, product_id, price,
       event_time AS purchase_date
FROM shop_events JOIN shop_products USING (product_id) WHERE event_type = 'purchase'
"""

ORDER_EVENT_RECONCILIATION = """
WITH booked AS (
    SELECT DISTINCT order_id, user_id, product_id, purchase_date,
           dense_rank() OVER (PARTITION BY user_id, product_id, purchase_date ORDER BY order_id) AS nth
    FROM shop_orders WHERE purchase_date IS NOT NULL
), observed AS (
    SELECT DISTINCT event_id, user_id, product_id, event_time AS purchase_date,
           dense_rank() OVER (PARTITION BY user_id, product_id, event_time ORDER BY event_id) AS nth
    FROM shop_events WHERE event_type = 'purchase' AND event_time IS NOT NULL
)
SELECT CAST(purchase_date AS DATE) AS purchase_day, count(order_id) AS order_count, count(event_id) AS event_count,
       count(*) FILTER (order_id IS NOT NULL AND event_id IS NOT NULL) AS matched_count,
       count(*) FILTER (event_id IS NULL) AS orders_only, count(*) FILTER (order_id IS NULL) AS events_only
FROM booked FULL JOIN observed USING (user_id, product_id, purchase_date, nth) GROUP BY ALL
"""

DAILY_CATEGORY_REVENUE = """
SELECT CAST(purchase_date AS DATE) AS purchase_day, category, count(*) AS order_count,
       count(DISTINCT user_id) AS buyer_count, count(*) FILTER (is_valid IS NOT true) AS invalid_orders,
       CAST(coalesce(sum(quantity) FILTER (is_valid), 0) AS BIGINT) AS units,
       coalesce(sum(quantity * o.price) FILTER (is_valid), 0) AS revenue
FROM (SELECT DISTINCT *, quantity > 0 AND isfinite(price) AND price >= 0 AS is_valid FROM shop_orders) o
LEFT JOIN shop_products USING (product_id) GROUP BY purchase_day, category
"""

PRODUCTS_BY_CATEGORY = """
SELECT category, count(*) AS product_count, string_agg(product_id, ',' ORDER BY product_id) AS product_ids
FROM shop_products GROUP BY ALL
"""

MARKETING_SUMMARY = """
SELECT campaign, channel, count(*) AS placement_count, count(*) FILTER (is_valid IS NOT true) AS invalid_discounts,
       avg(discount) FILTER (is_valid) AS mean_discount, max(discount) FILTER (is_valid) AS max_discount
FROM (SELECT *, discount >= 0 AND discount <= 1 AS is_valid FROM marketing) GROUP BY ALL
"""
