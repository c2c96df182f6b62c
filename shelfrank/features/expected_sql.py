"""Reference DuckDB SQL for the feature store queries, used by the tests to compute expected results."""

from shelfrank.warehouse.expected_sql import ACTIVE_DAYS, MEAN_MINUTES

FEATURES = """count_interactions_last_7_days, count_clicks_last_7_days, count_purchases_last_7_days,
       avg_daily_session_duration_minutes"""

FEATURE_VIEW = """
SELECT DISTINCT user_id, event_timestamp, count_interactions_last_7_days, count_clicks_last_7_days,
       count_purchases_last_7_days,
       CAST(CAST(avg_daily_session_duration_minutes AS VARCHAR) AS FLOAT) AS avg_daily_session_duration_minutes
FROM feature_history
"""


def latest_features_sql(as_of_date: str) -> str:
    """Return SQL that selects each user's latest feature row as of the start of ``as_of_date``."""
    return f"""
    SELECT user_id, event_timestamp, event_timestamp + INTERVAL 90 DAY AS expires_at, {FEATURES}
    FROM ({FEATURE_VIEW}) WHERE event_timestamp <= TIMESTAMP '{as_of_date}'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_timestamp DESC) = 1"""


FEATURE_HISTORICAL_RETRIEVAL = f"""
SELECT order_id, o.user_id, purchase_date, event_timestamp AS feature_timestamp, {FEATURES}
FROM shop_orders o LEFT JOIN ({FEATURE_VIEW}) f
    ON o.user_id = f.user_id AND event_timestamp BETWEEN purchase_date - INTERVAL 90 DAY AND purchase_date
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_timestamp DESC) = 1
"""

FEATURE_ONLINE_MATERIALIZE = f"SELECT * FROM ({latest_features_sql('2024-01-31')}) WHERE expires_at >= TIMESTAMP '2024-01-31'"

FEATURE_ONLINE_LOOKUP = f"""
WITH online AS ({latest_features_sql("2024-01-01")})
SELECT request_id, r.user_id,
       CASE WHEN kept.user_id IS NULL THEN 'missing' WHEN alive.user_id IS NULL THEN 'expired' ELSE 'present' END
           AS status,
       kept.event_timestamp AS feature_timestamp, alive.* EXCLUDE (user_id, event_timestamp, expires_at)
FROM reco_requests r
LEFT JOIN online kept ON kept.user_id = r.user_id
LEFT JOIN online alive ON alive.user_id = r.user_id AND alive.expires_at >= requested_at
"""

FEATURE_SNAPSHOTS_BACKFILL = f"""
WITH {ACTIVE_DAYS}, snapshots AS (
    SELECT user_id, unnest(generate_series(TIMESTAMP '2024-01-08', TIMESTAMP '2024-01-31', INTERVAL 1 DAY))
           AS event_timestamp
    FROM shop_users
), counts AS (
    SELECT s.user_id, event_timestamp, count(event_id) AS count_interactions_last_7_days,
           count(*) FILTER (event_type = 'click') AS count_clicks_last_7_days,
           count(*) FILTER (event_type = 'purchase') AS count_purchases_last_7_days
    FROM snapshots s LEFT JOIN shop_events e
        ON e.user_id = s.user_id AND event_time >= event_timestamp - INTERVAL 7 DAY AND event_time < event_timestamp
    GROUP BY ALL
), durations AS (
    SELECT user_id, event_timestamp, {MEAN_MINUTES} AS minutes
    FROM snapshots JOIN active_days USING (user_id) WHERE last_event < event_timestamp
    GROUP BY user_id, event_timestamp
)
SELECT counts.*, CAST(coalesce(minutes, 0) AS DECIMAL(10, 2)) AS avg_daily_session_duration_minutes
FROM counts LEFT JOIN durations USING (user_id, event_timestamp)
"""

FEATURE_LATE_DATA_SKEW = """
SELECT user_id, cutoff, count(*) FILTER (received_at < cutoff) AS live_count, count(*) AS final_count,
       count(*) FILTER (received_at >= cutoff AND event_type = 'purchase') AS missed_purchases
FROM shop_events
JOIN generate_series(TIMESTAMP '2024-01-10', TIMESTAMP '2024-01-31', INTERVAL 7 DAY) AS cutoffs(cutoff)
    ON event_time >= cutoff - INTERVAL 7 DAY AND event_time < cutoff
WHERE user_id IS NOT NULL
GROUP BY ALL HAVING live_count <> final_count
"""

FEATURE_FRESHNESS_REPORT = f"""
SELECT country, count(*) AS user_count, count(*) FILTER (days <= 90) AS fresh_users,
       count(*) FILTER (days > 90) AS expired_users, count(*) - count(days) AS missing_users,
       avg(days) FILTER (days <= 90) AS mean_age_days
FROM shop_users LEFT JOIN (
    SELECT user_id, (epoch_us(TIMESTAMP '2024-01-31') - epoch_us(event_timestamp)) / 864e8 AS days
    FROM ({latest_features_sql("2024-01-31")})
) USING (user_id)
GROUP BY ALL
"""

FEATURE_DRIFT = """
WITH builds AS (
    SELECT event_timestamp, count(*) AS user_count, avg(n) AS mean_interactions,
           avg(count_clicks_last_7_days) AS mean_clicks, avg(count_purchases_last_7_days) AS mean_purchases,
           avg(avg_daily_session_duration_minutes) AS mean_session_minutes,
           avg(if(n <= 0, 1, 0)) AS a, avg(if(n BETWEEN 1 AND 2, 1, 0)) AS b, avg(if(n BETWEEN 3 AND 5, 1, 0)) AS c,
           avg(if(n BETWEEN 6 AND 10, 1, 0)) AS d, avg(if(n > 10, 1, 0)) AS e
    FROM (SELECT DISTINCT *, count_interactions_last_7_days AS n FROM feature_history) GROUP BY ALL
)
SELECT * EXCLUDE (a, b, c, d, e),
       (abs(a - lag(a) OVER w) + abs(b - lag(b) OVER w) + abs(c - lag(c) OVER w) + abs(d - lag(d) OVER w)
        + abs(e - lag(e) OVER w)) / 2 AS drift
FROM builds WINDOW w AS (ORDER BY event_timestamp)
"""
