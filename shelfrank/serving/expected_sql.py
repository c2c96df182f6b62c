"""DuckDB reference SQL for the exact (non-approximate) serving queries, used by the tests to verify results.

The queries score every user against every product by brute force, so they are only suitable for small tables.
"""

from shelfrank.training.expected_sql import PAIRS

_MODEL_CTES = """finished AS (
    SELECT run_id, row_number() OVER (ORDER BY start_time DESC, run_id DESC) AS recency
    FROM training_runs WHERE experiment = 'als' AND status = 'FINISHED'
), known_users AS (
    SELECT * FROM model_users WHERE run_id = (SELECT run_id FROM finished WHERE recency = 1)
)"""


def _lists(users_table: str) -> str:
    return f"""scores AS (
    SELECT run_id, user_id, product_code, product_id,
           list_dot_product(CAST(u.factors AS DOUBLE[]), CAST(p.factors AS DOUBLE[])) AS score
    FROM {users_table} u JOIN model_products p USING (run_id) WHERE NOT list_contains(seen_codes, product_code)
), lists AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY run_id, user_id ORDER BY score DESC, product_code) AS INTEGER)
           AS rec_rank
    FROM scores QUALIFY rec_rank <= 10 AND product_id IS NOT NULL
)"""


SERVED_LISTS = f"{_MODEL_CTES}, {_lists('known_users')}"

SERVE_RECOMMENDATIONS = f"""
WITH {SERVED_LISTS}
SELECT request_id, user_id, rec_rank, product_id, score, NULL AS note FROM reco_requests JOIN lists USING (user_id)
UNION ALL
SELECT request_id, user_id, 1, 9999, 0, 'Cold-start fallback' FROM reco_requests ANTI JOIN known_users USING (user_id)
"""

RECOMMEND_ALL_USERS = f"WITH {SERVED_LISTS} SELECT user_id, rec_rank, product_id, score, run_id FROM lists"

RECOMMEND_IN_STOCK = f"""
WITH {SERVED_LISTS}
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_code) AS INTEGER) AS rec_rank,
       product_id, score, category, brand
FROM scores JOIN shop_products USING (product_id) ANTI JOIN shop_events USING (user_id, product_id)
WHERE stock > 0 QUALIFY rec_rank <= 10
"""

RECOMMENDATION_CACHE_REPLAY = f"""
WITH RECURSIVE {_MODEL_CTES}, asked AS (
    SELECT DISTINCT user_id, requested_at FROM reco_requests SEMI JOIN known_users USING (user_id)
), successors AS MATERIALIZED (
    SELECT a.user_id, a.requested_at AS computed_at, b.requested_at AS next_miss
    FROM asked a ASOF JOIN asked b ON a.user_id = b.user_id AND a.requested_at + INTERVAL 60 SECOND <= b.requested_at
), misses AS (
    SELECT user_id, min(requested_at) AS computed_at FROM asked GROUP BY user_id
    UNION ALL SELECT user_id, next_miss FROM misses JOIN successors USING (user_id, computed_at)
)
SELECT request_id, r.user_id,
       CASE WHEN computed_at IS NULL THEN 'fallback'
            WHEN row_number() OVER (PARTITION BY r.user_id, computed_at ORDER BY requested_at, request_id) = 1
            THEN 'miss' ELSE 'hit' END AS outcome,
       computed_at
FROM reco_requests r ASOF LEFT JOIN misses m ON r.user_id = m.user_id AND requested_at >= computed_at
"""

# Excludes the payload column because its formatting is unspecified.
RECOMMENDATION_CACHE_REFRESH = f"""
WITH {SERVED_LISTS}, entries AS (
    SELECT u.user_id, 'user:reco:' || u.user_id AS cache_key,
           CASE WHEN max(requested_at) > TIMESTAMP '2024-01-30 23:59:00' THEN 'kept'
                WHEN count(request_id) > 0 THEN 'refreshed' ELSE 'inserted' END AS outcome,
           if(outcome = 'kept', max(requested_at), TIMESTAMP '2024-01-31') AS computed_at
    FROM known_users u LEFT JOIN reco_requests r ON r.user_id = u.user_id AND requested_at <= TIMESTAMP '2024-01-31'
    GROUP BY u.user_id
)
SELECT entries.*, computed_at + INTERVAL 60 SECOND AS expires_at,
       coalesce(string_agg(product_id, ',' ORDER BY rec_rank), '') AS product_ids
FROM entries LEFT JOIN lists USING (user_id) GROUP BY ALL
"""

POPULAR_PRODUCTS = f"""
WITH {PAIRS}
SELECT CAST(row_number() OVER (ORDER BY sum(strength) DESC, product_id) AS INTEGER) AS rec_rank, product_id,
       CAST(sum(strength) AS BIGINT) AS total_strength, count(*) AS user_count
FROM pairs GROUP BY product_id QUALIFY rec_rank <= 10
"""

RECOMMEND_WITH_POPULAR_FALLBACK = f"""
WITH {SERVED_LISTS}
SELECT user_id, rec_rank, product_id, score, NULL AS note FROM lists SEMI JOIN shop_users USING (user_id)
UNION ALL
SELECT user_id, rec_rank, product_id, total_strength, 'Cold-start fallback'
FROM shop_users, ({POPULAR_PRODUCTS}) WHERE user_id NOT IN (SELECT user_id FROM known_users)
"""


def _popular_unseen_sql(users_table: str, pairs_table: str) -> str:
    return f"""
    SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) AS INTEGER)
           AS rec_rank, product_id, score
    FROM (FROM {users_table}, (SELECT product_id, CAST(sum(strength) AS BIGINT) AS score FROM {pairs_table} GROUP BY ALL))
    ANTI JOIN {pairs_table} USING (user_id, product_id) QUALIFY rec_rank <= 10"""


POPULAR_UNSEEN_RECOMMENDATIONS = f"""
WITH {PAIRS}
SELECT *, user_id NOT IN (SELECT user_id FROM pairs) AS is_cold FROM ({_popular_unseen_sql("shop_users", "pairs")})
"""

POPULARITY_RANKING_METRICS = f"""
WITH {PAIRS}, training AS (
    SELECT * FROM pairs WHERE NOT is_held_out
), tested AS (
    SELECT user_id, count(*) AS t, least(10, count(*)) AS m FROM pairs WHERE is_held_out GROUP BY user_id
), hits AS (
    SELECT user_id, rec_rank, row_number() OVER (PARTITION BY user_id ORDER BY rec_rank) AS so_far
    FROM ({_popular_unseen_sql("tested", "training")}) SEMI JOIN pairs USING (user_id, product_id)
), per_user AS (
    SELECT user_id, t, m, count(rec_rank) AS found, coalesce(sum(so_far / rec_rank), 0) AS precisions,
           coalesce(sum(1 / log2(rec_rank + 1)), 0) AS gain
    FROM tested LEFT JOIN hits USING (user_id) GROUP BY user_id, t, m
)
SELECT count(*) AS tested_users, CAST(coalesce(sum(found), 0) AS BIGINT) AS hits,
       sum(found) / sum(m) AS precision_at_10, sum(found) / sum(t) AS recall_at_10, avg(precisions / m) AS map_at_10,
       avg(gain / list_sum([1 / log2(r + 1) FOR r IN generate_series(1, m)])) AS ndcg_at_10
FROM per_user
"""

COUNTRY_FALLBACK_RECOMMENDATIONS = f"""
WITH {_MODEL_CTES}, audiences AS (
    SELECT if(grouping(country) = 1, 'global', 'country') AS list_source, country, product_id,
           count(DISTINCT user_id) AS user_count
    FROM shop_events JOIN shop_users USING (user_id) WHERE product_id IS NOT NULL
    GROUP BY GROUPING SETS ((country, product_id), (product_id))
), lists AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY list_source, country ORDER BY user_count DESC, product_id)
                   AS INTEGER) AS rec_rank
    FROM audiences QUALIFY rec_rank <= 10
), cold AS (
    SELECT user_id, country FROM shop_users ANTI JOIN known_users USING (user_id)
)
SELECT user_id, rec_rank, product_id, user_count, list_source FROM cold JOIN lists USING (country)
UNION ALL
SELECT user_id, rec_rank, product_id, user_count, list_source
FROM (FROM cold ANTI JOIN lists USING (country)), lists WHERE list_source = 'global'
"""

SIMILAR_PRODUCTS = f"""
WITH {_MODEL_CTES}, products AS (
    SELECT product_code, product_id, CAST(factors AS DOUBLE[]) AS vector
    FROM model_products JOIN finished USING (run_id)
    WHERE recency = 1 AND product_id IS NOT NULL AND list_dot_product(vector, vector) > 0
), scored AS (
    SELECT a.product_code, a.product_id, b.product_code AS neighbor_code, b.product_id AS neighbor_id,
           list_cosine_similarity(a.vector, b.vector) AS similarity
    FROM products a JOIN products b ON a.product_code <> b.product_code
)
SELECT product_code,
       CAST(row_number() OVER (PARTITION BY product_code ORDER BY similarity DESC, neighbor_code) AS INTEGER)
       AS neighbor_rank, product_id, neighbor_id, similarity
FROM scored QUALIFY neighbor_rank <= 10
"""

PRODUCT_AUDIENCES = f"""
WITH {SERVED_LISTS}
SELECT product_code, CAST(row_number() OVER (PARTITION BY product_code ORDER BY score DESC, user_id) AS INTEGER)
       AS audience_rank, product_id, user_id, score
FROM scores WHERE product_id IS NOT NULL QUALIFY audience_rank <= 100
"""

CO_INTERACTION_NEIGHBORS = f"""
WITH {PAIRS}, links AS (
    SELECT user_id, product_id, count(*) OVER (PARTITION BY product_id) AS audience FROM pairs
), scored AS (
    SELECT a.product_id, b.product_id AS neighbor_id, count(*) AS shared_users,
           count(*) / (a.audience + b.audience - count(*)) AS jaccard
    FROM links a JOIN links b ON a.user_id = b.user_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id, a.audience, b.audience HAVING count(*) >= 2
)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY jaccard DESC, neighbor_id) AS INTEGER)
       AS neighbor_rank, neighbor_id, shared_users, jaccard
FROM scored QUALIFY neighbor_rank <= 10
"""

MODEL_ARTIFACT_AUDIT = """
WITH runs AS (
    SELECT run_id FROM model_users UNION SELECT run_id FROM model_products
), seen AS (
    SELECT run_id, unnest(seen_codes) AS product_code FROM model_users
), dangling AS (
    SELECT run_id FROM seen ANTI JOIN model_products USING (run_id, product_code)
), unlisted AS (
    SELECT run_id FROM model_products ANTI JOIN shop_products USING (product_id) WHERE product_id IS NOT NULL
)
SELECT run_id, status,
       (SELECT count(*) FROM model_users WHERE run_id = r.run_id) AS n_users,
       (SELECT count(*) FROM model_products WHERE run_id = r.run_id) AS n_products,
       (SELECT count(*) FROM model_users WHERE run_id = r.run_id AND list_bool_and([x = 0 FOR x IN factors]))
           AS zero_users,
       (SELECT count(*) FROM model_products WHERE run_id = r.run_id AND list_bool_and([x = 0 FOR x IN factors]))
           AS zero_products,
       (SELECT count(*) FROM model_products WHERE run_id = r.run_id AND product_id IS NULL) AS unmapped_products,
       (SELECT count(*) FROM unlisted WHERE run_id = r.run_id) AS unlisted_products,
       (SELECT count(*) FROM seen WHERE run_id = r.run_id) AS seen_entries,
       (SELECT count(*) FROM dangling WHERE run_id = r.run_id) AS dangling_entries
FROM runs r LEFT JOIN training_runs USING (run_id)
"""

STORED_MODEL_RANKING_METRICS = f"""
WITH {_lists("model_users")}, targets AS (
    SELECT DISTINCT run_id, user_id, product_code
    FROM model_users JOIN shop_events USING (user_id) JOIN model_products USING (run_id, product_id)
    WHERE NOT list_contains(seen_codes, product_code)
), per_user AS (
    SELECT run_id, user_id, count(*) AS t, least(10, count(*)) AS m, count(rec_rank) AS found
    FROM targets LEFT JOIN lists USING (run_id, user_id, product_code) GROUP BY run_id, user_id
)
SELECT run_id, count(user_id) AS tested_users, CAST(coalesce(sum(found), 0) AS BIGINT) AS hits,
       sum(found) / sum(m) AS precision_at_10, sum(found) / sum(t) AS recall_at_10, avg(sign(found)) AS hit_rate
FROM (SELECT run_id FROM model_users INTERSECT SELECT run_id FROM model_products) LEFT JOIN per_user USING (run_id)
GROUP BY run_id
"""

MODEL_VERSION_OVERLAP = f"""
WITH {_MODEL_CTES}, {_lists("model_users")}, versions AS (
    SELECT recency, user_id, coalesce(list(product_id) FILTER (product_id IS NOT NULL), []) AS products,
           max(product_id) FILTER (rec_rank = 1) AS leader
    FROM model_users JOIN finished USING (run_id) LEFT JOIN lists USING (run_id, user_id) GROUP BY recency, user_id
)
SELECT user_id, CAST(len(a.products) AS INTEGER) AS old_size, CAST(len(b.products) AS INTEGER) AS new_size,
       CAST(len(list_intersect(a.products, b.products)) AS INTEGER) AS shared_products,
       coalesce(a.leader = b.leader, false) AS same_first
FROM versions a JOIN versions b USING (user_id) WHERE a.recency = 2 AND b.recency = 1
"""

COLD_START_USERS = f"""
WITH {_MODEL_CTES}, {PAIRS}
SELECT user_id, count(*) AS request_count, min(requested_at) AS first_requested_at,
       user_id IN (SELECT user_id FROM shop_users) AS is_registered,
       user_id IN (SELECT user_id FROM pairs) AS is_trainable
FROM reco_requests ANTI JOIN known_users USING (user_id) GROUP BY user_id
"""

RECOMMENDATION_EXPOSURE = f"""
WITH {SERVED_LISTS}
SELECT product_id, category, count(DISTINCT user_id) AS listed_users,
       count(DISTINCT user_id) FILTER (rec_rank = 1) AS first_place_users, min(rec_rank) AS best_rank,
       count(DISTINCT request_id) AS impressions
FROM shop_products LEFT JOIN lists USING (product_id) LEFT JOIN reco_requests USING (user_id) GROUP BY ALL
"""

RECOMMENDATION_ATTRIBUTION = f"""
WITH {SERVED_LISTS}, asked AS (
    SELECT event_id, e.user_id, product_id, event_type, request_id
    FROM shop_events e LEFT JOIN reco_requests r
        ON r.user_id = e.user_id AND requested_at BETWEEN event_time - INTERVAL 30 MINUTE AND event_time
    WHERE event_type IN ('click', 'add_to_cart', 'purchase')
      AND e.user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY requested_at DESC, request_id DESC) = 1
)
SELECT asked.*, min(rec_rank) FILTER (request_id IS NOT NULL) AS rec_rank
FROM asked LEFT JOIN lists USING (user_id, product_id) GROUP BY ALL
"""
