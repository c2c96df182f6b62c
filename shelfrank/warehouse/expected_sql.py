"""Reference DuckDB SQL for the warehouse queries. The tests compare each query's output with its reference."""

RECENT = "event_time >= TIMESTAMP '2024-01-24'"

ACTIVE_DAYS = """active_days AS (
    SELECT user_id, CAST(event_time AS DATE) AS event_date, count(*) AS event_count,
           min(event_time) AS first_event, max(event_time) AS last_event,
           epoch_us(max(event_time)) - epoch_us(min(event_time)) AS span
    FROM shop_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
)"""

# Mean capped session duration in minutes, rounded half up to two decimal places.
MEAN_MINUTES = "CAST((2 * sum(least(span, 7200000000)) // (count(*) * 600000) + 1) // 2 AS BIGINT) * 0.01"


def _parse_date_sql(column: str) -> str:
    matches_format = f"regexp_full_match({column}, '\\d{{4}}-\\d\\d-\\d\\d')"
    return (
        f"if({matches_format} AND {column} >= '0001', try_cast({column} AS DATE), NULL)"
    )


STG_EVENTS = """
SELECT event_id, user_id, product_id, event_type, event_time AS event_timestamp, session_id, device FROM shop_events
"""

STG_USERS = f"""
SELECT user_id, try_cast(age AS INTEGER) AS age, gender, country,
       CAST({_parse_date_sql("registration_date")} AS TIMESTAMP) AS registration_timestamp, premium AS is_premium
FROM shop_users
"""

STG_PRODUCTS = f"""
SELECT product_id, brand AS product_brand, category,
       try_cast(round(try_cast(CAST(price AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DECIMAL(10, 2)) AS price,
       try_cast(round(try_cast(CAST(rating AS VARCHAR) AS DECIMAL(38, 20)), 1) AS DECIMAL(2, 1)) AS rating,
       try_cast(stock AS INTEGER) AS stock, {_parse_date_sql("created_at")} AS created_at
FROM shop_products
"""

STAGING_CONVERSION_REPORT = f"""
WITH before AS (
    SELECT 'stg_events' AS view_name, * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM shop_events) ON *)
    UNION ALL SELECT 'stg_users', * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM shop_users) ON *)
    UNION ALL SELECT 'stg_products', * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM shop_products) ON *)
), after AS (
    SELECT 'stg_events' AS view_name, * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM ({STG_EVENTS})) ON *)
    UNION ALL SELECT 'stg_users', * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM ({STG_USERS})) ON *)
    UNION ALL SELECT 'stg_products', * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM ({STG_PRODUCTS})) ON *)
)
SELECT a.view_name, a.name AS column_name, b.value AS values_present, b.value - a.value AS values_failed
FROM after a JOIN before b ON a.view_name = b.view_name AND b.name = CASE a.name
    WHEN 'event_timestamp' THEN 'event_time' WHEN 'registration_timestamp' THEN 'registration_date'
    WHEN 'is_premium' THEN 'premium' WHEN 'product_brand' THEN 'brand' ELSE a.name END
"""

FACT_EVENTS = """
SELECT event_id AS event_key, user_id, product_id, brand AS product_brand, category, event_type,
       event_time AS event_timestamp
FROM shop_events LEFT JOIN shop_products USING (product_id)
"""

USER_PRODUCT_INTERACTIONS = f"SELECT * EXCLUDE (event_key) FROM ({FACT_EVENTS})"

DIM_USERS = f"""
SELECT user_id, country, registration_timestamp, count(event_id) AS total_lifetime_interactions,
       min(event_time) AS first_active_timestamp, max(event_time) AS last_active_timestamp
FROM ({STG_USERS}) LEFT JOIN shop_events USING (user_id)
GROUP BY ALL
"""

FAVORITE_CATEGORY_7D = f"""
WITH counted AS (
    SELECT user_id, category, count(*) AS total, count(*) FILTER ({RECENT}) AS recent
    FROM shop_events JOIN shop_products USING (product_id)
    WHERE user_id IS NOT NULL AND category IS NOT NULL GROUP BY ALL
)
SELECT user_id, first(category ORDER BY total DESC, category) AS favorite_all_time,
       first(category ORDER BY recent DESC, category) FILTER (recent > 0) AS favorite_7d,
       max(recent) AS favorite_7d_events
FROM counted GROUP BY ALL
"""

MART_USER_FEATURES = f"""
WITH {ACTIVE_DAYS}, counts AS (
    SELECT user_id, country, count(*) FILTER ({RECENT}) AS count_interactions_last_7_days,
           count(*) FILTER ({RECENT} AND event_type = 'click') AS count_clicks_last_7_days,
           count(*) FILTER ({RECENT} AND event_type = 'purchase') AS count_purchases_last_7_days
    FROM shop_users LEFT JOIN shop_events USING (user_id) GROUP BY ALL
)
SELECT counts.*, favorite_all_time AS favorite_category_last_7_days,
       CAST(coalesce(minutes, 0) AS DECIMAL(10, 2)) AS avg_daily_session_duration_minutes,
       TIMESTAMP '2024-01-31' AS event_timestamp
FROM counts
LEFT JOIN ({FAVORITE_CATEGORY_7D}) USING (user_id)
LEFT JOIN (SELECT user_id, {MEAN_MINUTES} AS minutes FROM active_days GROUP BY user_id) USING (user_id)
"""

DAILY_USER_SESSIONS = f"""
WITH {ACTIVE_DAYS}
SELECT * EXCLUDE (span), least(span / 6e7, 120) AS session_minutes, span > 7200000000 AS is_capped FROM active_days
"""


def _duplicate_check_sql(table: str, key: str) -> str:
    return f"SELECT '{table}', 'repeated_id', count(*), count(*) - count(DISTINCT {key}) FROM {table}"


def _validity_checks_sql(table: str, time_column: str) -> list[str]:
    failure_conditions = {
        "null_user": "user_id IS NULL",
        "null_product": "product_id IS NULL",
        "null_time": f"{time_column} IS NULL",
        "unknown_user": "user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM shop_users)",
        "unknown_product": "product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM shop_products)",
    }
    return [
        f"SELECT '{table}', '{name}', count(*), count(*) FILTER (fails) FROM (SELECT {condition} AS fails FROM {table})"
        for name, condition in failure_conditions.items()
    ]


_CHECKS = [
    *(
        _duplicate_check_sql(f"shop_{entity}s", f"{entity}_id")
        for entity in ("user", "product", "event", "order")
    ),
    *_validity_checks_sql("shop_events", "event_time"),
    *_validity_checks_sql("shop_orders", "purchase_date"),
]

RAW_INTEGRITY_REPORT = f"""
SELECT *, rows_failed = 0 AS passed
FROM ({" UNION ALL ".join(_CHECKS)}) AS checks(table_name, check_name, rows_checked, rows_failed)
"""
