"""The build report restated in plain DuckDB SQL. The tests compare the query with this statement."""

WAREHOUSE_BUILD = """
WITH listed AS (SELECT event_time FROM shop_events SEMI JOIN shop_users USING (user_id))
SELECT unnest(['stg_events', 'fact_events', 'user_product_interactions']) AS model_name,
       unnest(['view', 'table', 'table']) AS materialization,
       count(*) AS row_count, count(DISTINCT user_id) AS user_count, count(*) AS event_count
FROM shop_events
UNION ALL SELECT 'stg_users', 'view', count(*), count(*), NULL FROM shop_users
UNION ALL SELECT 'stg_products', 'view', count(*), NULL, NULL FROM shop_products
UNION ALL SELECT 'dim_users', 'table', count(*), count(*), (SELECT count(*) FROM listed) FROM shop_users
UNION ALL SELECT 'mart_user_features', 'table', count(*), count(*),
                 (SELECT count(*) FROM listed WHERE event_time >= TIMESTAMP '2024-01-24') FROM shop_users
"""
