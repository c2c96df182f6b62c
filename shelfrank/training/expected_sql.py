"""DuckDB reference SQL for the training queries with exact results. Tests compare each query with its reference."""

PAIRS = """pairs AS (
    SELECT user_id, product_id, count(*) AS strength,
           CAST('0x' || left(md5(user_id || ':' || product_id || ':42'), 8) AS BIGINT) % 100 >= 80 AS is_held_out
    FROM shop_events WHERE user_id IS NOT NULL AND product_id IS NOT NULL GROUP BY user_id, product_id
)"""

INTERACTION_STRENGTH = f"WITH {PAIRS} SELECT user_id, product_id, strength AS interaction_strength FROM pairs"

WEIGHTED_INTERACTION_STRENGTH = """
SELECT user_id, product_id, count(*) AS event_count,
       CAST(sum(CASE event_type WHEN 'click' THEN 2 WHEN 'wishlist' THEN 3 WHEN 'add_to_cart' THEN 4
                WHEN 'purchase' THEN 8 WHEN 'remove_from_cart' THEN 0 ELSE 1 END) AS BIGINT) AS weighted_strength
FROM shop_events WHERE user_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
"""

INTERACTION_MATRIX = f"""
WITH {PAIRS}
SELECT dense_rank() OVER (ORDER BY user_id) - 1 AS user_code,
       dense_rank() OVER (ORDER BY product_id) - 1 AS product_code,
       user_id, product_id, CAST(strength AS DOUBLE) AS strength
FROM pairs
"""

ID_CODE_MAPS = f"""
WITH cells AS ({INTERACTION_MATRIX})
SELECT 'user' AS entity, user_id AS entity_id, user_code AS entity_code FROM cells
UNION SELECT 'product', product_id, product_code FROM cells
"""

MATRIX_SHAPE = f"""
WITH {PAIRS}
SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT product_id) AS n_products, count(*) AS n_pairs,
       CAST(coalesce(sum(strength), 0) AS BIGINT) AS total_strength, coalesce(max(width), 0) AS max_products_per_user,
       n_pairs / nullif(n_users * n_products, 0) AS density,
       (SELECT count(*) FROM shop_events WHERE user_id IS NULL OR product_id IS NULL) AS dropped_rows
FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS width FROM pairs)
"""

INTERACTION_SPLIT = f"""
WITH {PAIRS}
SELECT user_id, product_id, strength AS interaction_strength, if(is_held_out, 'test', 'train') AS subset FROM pairs
"""

LATEST_FINISHED_RUN = """
SELECT experiment, run_id, start_time, params.factors, params.regularization, params.iterations, recall_at_10
FROM training_runs WHERE status = 'FINISHED'
QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY start_time DESC, run_id DESC) = 1
"""
