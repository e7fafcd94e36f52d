"""DuckDB SQL equivalents of the operations jobs."""

from blendbook.plans.metering_sql import NOW, seconds

CREATED_RESOURCES_CTE = """
created_resources AS (
    SELECT c.dag_id, c.run_id, c.user_id, create_task, delete_task, c.xcom.zone AS zone, c.end_date AS created_at
    FROM task_instances c
    JOIN (VALUES ('create-user-disk', 'delete-user-disk'),
                 ('create-disk-prep-vm', 'delete-disk-prep-vm'),
                 ('create-vault-vm', 'delete-vault-vm'),
                 ('create-eval-vault-vm', 'delete-eval-vault-vm'),
                 ('create-data-extraction-vm', 'delete-extraction-vm')) AS pairs(create_task, delete_task)
      ON c.task_id = create_task
    WHERE c.state = 'success' AND c.end_date IS NOT NULL
),
deletions AS (SELECT dag_id, run_id, user_id, task_id AS delete_task, task_id, state, end_date FROM task_instances)"""

RUN_OUTCOME_NOTICES = """
SELECT dag_id, run_id, user_id, user_email, count(*) FILTER (state IN ('failed', 'upstream_failed')) AS n_failed,
       CASE WHEN bool_or(xcom.exhausted_zone <> '' OR xcom.quota_exceeded_zone <> '') THEN 'suppressed'
            WHEN bool_or(state IS NULL OR state = 'running') THEN 'unfinished'
            WHEN n_failed > 0 THEN 'user_job_failure' ELSE 'user_job_success' END AS outcome
FROM task_instances LEFT JOIN user_registry USING (user_id)
WHERE ends_with(dag_id, '_user_job')
GROUP BY dag_id, run_id, user_id, user_email
"""

LEAKED_RESOURCES = f"""
WITH {CREATED_RESOURCES_CTE}
SELECT dag_id, run_id, user_id, create_task, zone, created_at, {seconds("created_at", NOW)} AS seconds_alive,
       if(task_id IS NULL, 'absent', coalesce(state, 'not_started')) AS delete_state
FROM created_resources LEFT JOIN deletions USING (dag_id, run_id, user_id, delete_task)
WHERE created_at < {NOW} - INTERVAL 6 HOUR AND state IS DISTINCT FROM 'success'
"""

ZONE_PEAK_CONCURRENCY = f"""
WITH {CREATED_RESOURCES_CTE},
machines AS (
    SELECT zone, created_at, coalesce(if(state = 'success', end_date, NULL), {NOW}) AS gone_at
    FROM created_resources LEFT JOIN deletions USING (dag_id, run_id, user_id, delete_task)
    WHERE create_task <> 'create-user-disk' AND zone IS NOT NULL AND created_at < gone_at
),
loads AS (
    SELECT zone, moment, count(*) AS n_machines, count(*) FILTER (created_at <= moment AND moment < gone_at) AS alive
    FROM (SELECT DISTINCT zone, created_at AS moment FROM machines) JOIN machines USING (zone)
    GROUP BY zone, moment
)
SELECT zone, n_machines, alive AS peak, moment AS peak_at FROM loads
QUALIFY row_number() OVER (PARTITION BY zone ORDER BY alive DESC, moment) = 1
"""

ZONE_EXHAUSTION_RATES = """
SELECT coalesce(p.xcom.zone, 'unknown') AS zone, date_trunc('week', a.start_date)::DATE AS week_start,
       count(*) AS n_attempts, count(*) FILTER (a.state = 'failed') AS n_failed,
       count(*) FILTER (a.xcom.exhausted_zone <> '') AS n_exhausted,
       count(*) FILTER (a.xcom.quota_exceeded_zone <> '') AS n_quota,
       count(*) FILTER (a.xcom.exhausted_zone <> '' OR a.xcom.quota_exceeded_zone <> '') / count(*) AS shortage_rate
FROM task_instances a
LEFT JOIN task_instances p ON p.dag_id = a.dag_id AND p.run_id = a.run_id AND p.task_id = 'publish-run-parameters'
WHERE starts_with(a.task_id, 'create-') AND ends_with(a.task_id, '-vm')
  AND a.state IN ('success', 'failed') AND a.start_date IS NOT NULL
GROUP BY 1, 2
"""
