"""DuckDB SQL batch queries that compute the final state of the competition streams from the full tables."""

from blendbook.plans.scores_sql import PAIRS_CTE
from blendbook.plans.uploads_sql import strict_date_sql


def _json_string_field(name: str) -> str:
    return f"if(json_type(body, '$.{name}') = 'VARCHAR', body ->> '$.{name}', NULL)"


REQUEST_QUEUE_DRAIN = f"""
WITH requests AS (
    SELECT split_part(object_name, '/', 2) AS dag_id, split_part(object_name, '/', 3) AS run_id,
           if(json_valid(content), content, 'null') AS body, {_json_string_field("user_id")} AS requester
    FROM storage_objects WHERE regexp_full_match(object_name, 'user_requests/[^/]+/[^/]+')
)
SELECT dag_id, run_id, count(*) AS n_requests, count(requester) AS n_valid, min(requester) AS user_id, CASE
    WHEN n_valid = 0 THEN 'malformed'
    WHEN NOT regexp_full_match(dag_id, '(stocks|trial|demand)_(user|inference)_job') THEN 'unknown_dag'
    WHEN bool_or(has_run) THEN 'already_run' ELSE 'triggered' END AS status
FROM requests LEFT JOIN (SELECT DISTINCT dag_id, run_id, true AS has_run FROM task_instances) USING (dag_id, run_id)
GROUP BY dag_id, run_id
"""

NOTIFICATION_STREAM = f"""
WITH decoded AS (
    SELECT split_part(object_name, '/', 2) AS topic, split_part(object_name, '/', 3) AS message_id,
           replace(try(decode(from_base64(content))), '''', '"') AS json_text
    FROM storage_objects WHERE bucket = 'platform' AND regexp_full_match(object_name, 'messages/[^/]+/[^/]+')
)
SELECT topic, message_id, json_type(body) = 'OBJECT' AS readable, {_json_string_field("event")} AS event,
       {_json_string_field("email")} AS email, {_json_string_field("user")} AS user_id,
       (topic = 'new_user' AND email IS NOT NULL) OR (topic = 'new_submission' AND user_id IS NOT NULL) AS notify
FROM (SELECT *, if(json_valid(json_text), json_text, 'null') AS body FROM decoded)
"""

STREAM_ROUND_ARRIVALS = f"""
WITH arrivals AS (
    SELECT bucket AS challenge, {strict_date_sql("split_part(object_name, '/', 2)")} AS round_date,
           split_part(object_name, '/', 4) AS user_id, min(updated) AS arrived_at
    FROM storage_objects WHERE regexp_full_match(object_name, 'inference/[^/]+/predictions/[^/]+/[^/]+')
    GROUP BY ALL
)
SELECT challenge, round_date, count(*) AS n_delivered,
       count(*) FILTER (arrived_at <= round_date + INTERVAL '2 days 19 hours') AS n_on_time,
       min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM arrivals WHERE round_date IS NOT NULL GROUP BY challenge, round_date
"""

STREAM_LIVE_SCORES = f"""
WITH {PAIRS_CTE}
SELECT challenge, user_id, count(*) AS n_matched, max(obs_date) AS last_obs_date, avg(loss) AS log_loss
FROM pairs WHERE stage = 'inference' GROUP BY challenge, user_id
"""
