"""Reference DuckDB SQL for the ingestion queries, used by the tests to compute expected results."""


def split_csv_lines_sql(file_name: str) -> str:
    """Return SQL that splits a source file's non-empty lines into the field list ``f``, null for malformed lines."""
    pattern = "^" + ",".join(['("(?:[^"]|"")*"|[^",]*)'] * 7) + "$"
    fields = ", ".join(
        f"regexp_extract(line_text, '{pattern}', {group})" for group in range(1, 8)
    )
    unquoted = """nullif(if(starts_with(x, '"'), replace(substr(x, 2, length(x) - 2), '""', '"'), x), '')"""
    return f"""
    SELECT line_id, line_text,
           if(regexp_matches(line_text, '{pattern}'), list_transform([{fields}], lambda x: {unquoted}), NULL) AS f
    FROM export_lines
    WHERE file_name = '{file_name}' AND line_text <> ''"""


def _id(field: str) -> str:
    return f"if(regexp_full_match({field}, '[0-9]+([.]0)?'), try_cast(split_part({field}, '.', 1) AS BIGINT), NULL)"


EVENTS_CSV_INGEST = f"""
WITH typed AS (
    SELECT line_id, f, {_id("f[1]")} AS event_id, {_id("f[2]")} AS user_id, {_id("f[3]")} AS product_id,
           if(regexp_full_match(f[5], '\\d{{4}}-\\d\\d-\\d\\d ([01]\\d|2[0-3]):[0-5]\\d:[0-5]\\d') AND f[5] >= '0001',
              try_cast(f[5] AS TIMESTAMP), NULL) AS event_timestamp
    FROM ({split_csv_lines_sql("events_data.csv")})
    WHERE line_text <> 'event_id,user_id,product_id,event_type,timestamp,session_id,device'
), judged AS (
    SELECT *, CASE WHEN f IS NULL THEN 'shape'
                   WHEN event_id IS NULL OR (f[2] IS NULL) <> (user_id IS NULL)
                                         OR (f[3] IS NULL) <> (product_id IS NULL) THEN 'id'
                   WHEN (f[5] IS NULL) <> (event_timestamp IS NULL) THEN 'time' END AS reject_reason
    FROM typed
)
SELECT line_id, event_id, user_id, product_id, f[4] AS event_type, event_timestamp, f[6] AS session_id,
       f[7] AS device, reject_reason
FROM judged WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT line_id, reject_reason FROM judged WHERE reject_reason IS NOT NULL
"""

USERS_UPSERT = f"""
WITH changes AS (
    SELECT {_id("f[1]")} AS user_id, f[2] AS user_name,
           if(regexp_full_match(f[3], '-?[0-9]+'), try_cast(f[3] AS BIGINT), NULL) AS age,
           f[4] AS gender, f[5] AS country, f[6] AS registration_date,
           CASE lower(f[7]) WHEN 'true' THEN true WHEN 'false' THEN false END AS premium
    FROM ({split_csv_lines_sql("users_data.csv")})
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_id DESC) = 1
)
SELECT *, if(user_id IN (SELECT user_id FROM shop_users), 'updated', 'inserted') AS outcome FROM changes
UNION ALL
SELECT *, 'kept' FROM shop_users ANTI JOIN changes USING (user_id)
"""

USERS_CSV_EXPORT = """
SELECT user_id, nullif(user_name, '') AS user_name, age, nullif(gender, '') AS gender,
       nullif(country, '') AS country, nullif(registration_date, '') AS registration_date, premium
FROM shop_users
"""

PREVIEW_USERS = "SELECT * FROM shop_users ORDER BY user_id LIMIT 5"
