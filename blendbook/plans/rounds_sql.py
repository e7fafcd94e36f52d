"""DuckDB SQL equivalents of the weekly round jobs."""

from blendbook.plans.uploads_sql import SPLIT_LINES_EXPR

ENTRIES_CTE = """
entries AS (
    SELECT *,
           EXISTS (SELECT 1 FROM storage_objects
                   WHERE bucket = bucket_id AND starts_with(object_name, challenge || '/active/')) AS active,
           EXISTS (SELECT 1 FROM storage_objects
                   WHERE bucket = challenge AND starts_with(object_name, 'artifacts/')
                     AND string_split(object_name, '/')[-2] = user_id) AS has_model
    FROM (SELECT *, unnest(['stocks', 'trial', 'demand']) AS challenge FROM user_registry)
)"""

ELIGIBLE_USERS = f"""
WITH {ENTRIES_CTE}
SELECT challenge, user_id, active, dataset_id, if(active, user_id || '-20240630180000', NULL) AS run_id
FROM entries WHERE has_model
"""

JOIN_ROUND_REMINDER = f"""
WITH {ENTRIES_CTE}
SELECT challenge, user_email, username, bucket_id FROM entries WHERE deleted_on IS NULL AND NOT active
QUALIFY row_number() OVER (PARTITION BY challenge, user_email ORDER BY user_id) = 1
"""

PENDING_INFERENCE_JOBS = f"""
WITH {ENTRIES_CTE},
expected AS (
    SELECT challenge, user_id, count(*) OVER (PARTITION BY challenge) AS n_expected
    FROM entries WHERE has_model AND active AND challenge <> 'demand'
)
SELECT * FROM expected
WHERE NOT EXISTS (
    SELECT 1 FROM storage_objects
    WHERE bucket = challenge AND starts_with(object_name, 'inference/2024-06-28/predictions/')
      AND string_split(object_name, '/')[-2] = user_id)
"""

ROUND_RERUN_OVERWRITE = f"""
WITH {ENTRIES_CTE}
SELECT challenge, round_date, count(*) AS n_rows, count(DISTINCT user_id) AS n_users
FROM predictions LEFT JOIN entries USING (challenge, user_id)
WHERE stage = 'inference' AND round_date IS NOT NULL
  AND (challenge <> 'stocks' OR round_date <> DATE '2024-06-28' OR active)
GROUP BY challenge, round_date
"""

BOT_SUBMISSION_REQUESTS = f"""
WITH switches AS (
    SELECT string_split(unnest({SPLIT_LINES_EXPR}[2:]), ',') AS f
    FROM storage_objects WHERE bucket = 'platform' AND object_name = 'config/bots.csv'
)
SELECT f[1] AS bot, f[3] AS challenge, user_id, dataset_id, challenge || '_user_job' AS dag_id,
       user_id || '-20240629120000' AS run_id, 0 AS dag_retries
FROM switches JOIN user_registry ON user_email = f[2]
WHERE NOT list_contains(f, '') AND f[4] = 'True' AND deleted_on IS NULL
QUALIFY row_number() OVER (PARTITION BY bot, challenge ORDER BY user_id) = 1
"""

ROUND_MARKER_CHANGES = f"""
WITH {ENTRIES_CTE},
bots AS (SELECT DISTINCT challenge, user_id, true AS is_bot FROM ({BOT_SUBMISSION_REQUESTS}))
SELECT challenge, user_id, bucket_id, if(active, 'clear', 'set') AS action
FROM entries LEFT JOIN bots USING (challenge, user_id)
WHERE if(is_bot, NOT active, active AND has_model)
"""

SUBMISSION_FUNNEL = f"""
WITH {ENTRIES_CTE},
steps AS (
    SELECT challenge, date_trunc('month', created_on)::DATE AS signup_month,
           EXISTS (SELECT 1 FROM storage_objects
                   WHERE bucket = bucket_id AND starts_with(object_name, challenge || '/code/')) AS coded,
           EXISTS (SELECT 1 FROM storage_objects
                   WHERE bucket = challenge AND starts_with(object_name, 'artifacts/' || user_id || '/')) AS trained,
           EXISTS (SELECT 1 FROM predictions p
                   WHERE p.challenge = e.challenge AND p.user_id = e.user_id AND stage = 'inference') AS live,
           EXISTS (SELECT 1 FROM prize_assignment a
                   WHERE problem_id = challenge AND a.user_id = e.user_id AND prize_percentage > 0) AS rewarded
    FROM entries e
)
SELECT challenge, signup_month, count(*) AS n_users, count(*) FILTER (coded) AS n_code,
       count(*) FILTER (coded AND trained) AS n_model, count(*) FILTER (coded AND trained AND live) AS n_live,
       count(*) FILTER (coded AND trained AND live AND rewarded) AS n_rewarded
FROM steps GROUP BY challenge, signup_month
"""
