"""The validation rules stated in DuckDB SQL, as an independent check of the decoder.

``JUDGED_LOG_SQL`` turns the ``wire_messages`` and ``feed_config`` views into
one row per log row with the decoded reading and ``reject_reason``, exactly as
``decode.judge_messages`` does, but with DuckDB's JSON functions.  Single-
quoted bodies are first rewritten as JSON: the body is split into quoted
strings and other text, and each single-quoted string is re-quoted.  Query SQL
elsewhere in the package is written over the views ``judged`` and
``valid_readings`` that ``with_readings`` defines.
"""

# One row per log row: message columns, decoded reading and reject reason.
JUDGED_LOG_SQL = r"""
tokens AS (
    SELECT m.*, regexp_extract_all(m.body, '"(?:[^"\\]|\\.)*"|''(?:[^''\\]|\\.)*''|[^"'']+') AS toks
    FROM wire_messages m
),
rewritten AS (
    SELECT t.* EXCLUDE (toks),
           array_to_string(list_transform(toks, lambda x: CASE WHEN x[1] = '''' THEN
               '"' || replace(replace(x[2:-2], '"', '\"'), '\''', '''') || '"' ELSE x END), '') AS j,
           length(array_to_string(toks, '')) = length(t.body) AS covered
    FROM tokens t
),
checked AS (
    SELECT r.*,
           CASE WHEN covered AND json_valid(j) THEN json_type(j) = 'OBJECT' ELSE false END AS obj_ok
    FROM rewritten r
),
parsed AS (
    SELECT c.*,
           CASE WHEN obj_ok AND json_type(j, '$.sender_no') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
                THEN TRY_CAST(json_extract_string(j, '$.sender_no') AS DOUBLE) END AS sender_d,
           CASE WHEN obj_ok AND json_type(j, '$.area') = 'VARCHAR' THEN json_extract_string(j, '$.area') END AS area_s,
           CASE WHEN obj_ok AND json_type(j, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
                THEN TRY_CAST(json_extract_string(j, '$.value') AS DOUBLE) END AS value_d,
           CASE WHEN obj_ok THEN json_extract(j, '$.created_timestamp') END AS c_arr,
           CASE WHEN obj_ok THEN json_extract(j, '$.event_timestamp') END AS e_arr
    FROM checked c
),
timed AS (
    SELECT p.*, coalesce(z.zone, 'UTC') AS zone,
           CASE WHEN json_type(c_arr) = 'ARRAY' AND json_array_length(c_arr) >= 6
                 AND list_bool_and(list_transform(range(6), lambda i: json_type(c_arr, '$[' || i || ']') IN ('BIGINT', 'UBIGINT')))
                THEN TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:%02d',
                    TRY_CAST(c_arr->>'$[0]' AS INTEGER), TRY_CAST(c_arr->>'$[1]' AS INTEGER), TRY_CAST(c_arr->>'$[2]' AS INTEGER),
                    TRY_CAST(c_arr->>'$[3]' AS INTEGER), TRY_CAST(c_arr->>'$[4]' AS INTEGER), TRY_CAST(c_arr->>'$[5]' AS INTEGER)) AS TIMESTAMP)
           END AS c_wall,
           CASE WHEN json_type(e_arr) = 'ARRAY' AND json_array_length(e_arr) >= 6
                 AND list_bool_and(list_transform(range(6), lambda i: json_type(e_arr, '$[' || i || ']') IN ('BIGINT', 'UBIGINT')))
                THEN TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:%02d',
                    TRY_CAST(e_arr->>'$[0]' AS INTEGER), TRY_CAST(e_arr->>'$[1]' AS INTEGER), TRY_CAST(e_arr->>'$[2]' AS INTEGER),
                    TRY_CAST(e_arr->>'$[3]' AS INTEGER), TRY_CAST(e_arr->>'$[4]' AS INTEGER), TRY_CAST(e_arr->>'$[5]' AS INTEGER)) AS TIMESTAMP)
           END AS e_wall
    FROM parsed p
    LEFT JOIN (SELECT area, min(source_zone) AS zone FROM feed_config WHERE area IN ('A', 'B', 'C', 'D') GROUP BY area) z
      ON p.area_s = z.area
),
judged AS (
    SELECT log_offset, feed, exchange, routing_key, body, received_at,
           CASE
             WHEN routing_key NOT IN ('ontime.temp', 'ontime.hum', 'ontime.ups', 'ontime.aqi',
                                      'late.temp', 'late.hum', 'late.ups', 'late.aqi') THEN 'bad_type'
             WHEN NOT coalesce(obj_ok, false) THEN 'malformed_json'
             WHEN sender_d IS NULL OR isnan(sender_d) OR isinf(sender_d)
                  OR trunc(sender_d) < -2147483648 OR trunc(sender_d) > 2147483647 THEN 'bad_sender'
             WHEN area_s IS NULL OR area_s NOT IN ('A', 'B', 'C', 'D') THEN 'bad_area'
             WHEN value_d IS NULL OR isnan(value_d) OR isinf(value_d) THEN 'bad_value'
             WHEN c_wall IS NULL OR e_wall IS NULL THEN 'bad_timestamp'
           END AS reject_reason,
           CAST(timezone('UTC', timezone(zone, c_wall)) AS TIMESTAMP) AS c_utc,
           CAST(timezone('UTC', timezone(zone, e_wall)) AS TIMESTAMP) AS e_utc,
           sender_d, area_s, value_d
    FROM timed
),
judged_log AS (
    SELECT log_offset, feed, exchange, routing_key, body, received_at,
           CASE WHEN reject_reason IS NULL THEN split_part(routing_key, '.', 1) END AS lane,
           CASE WHEN reject_reason IS NULL THEN split_part(routing_key, '.', 2) END AS sensor_type,
           CASE WHEN reject_reason IS NULL THEN CAST(trunc(sender_d) AS INTEGER) END AS sender_no,
           CASE WHEN reject_reason IS NULL THEN area_s END AS area,
           CASE WHEN reject_reason IS NULL THEN value_d END AS value,
           CASE WHEN reject_reason IS NULL THEN c_utc END AS created_timestamp,
           CASE WHEN reject_reason IS NULL THEN e_utc END AS event_timestamp,
           reject_reason
    FROM judged
),
valid_readings AS (SELECT * FROM judged_log WHERE reject_reason IS NULL)
"""


def with_readings(query: str) -> str:
    """A full DuckDB statement: the judged log as CTEs, then ``query`` over them."""
    return "WITH " + JUDGED_LOG_SQL.strip() + "\n" + query


# validate_readings: every log row judged.
VALIDATE_READINGS_SQL = with_readings(
    "SELECT log_offset, lane, sensor_type, sender_no, area, value, created_timestamp, event_timestamp, reject_reason "
    "FROM judged_log"
)
