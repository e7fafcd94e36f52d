"""DuckDB SQL reference query for the run closeout job."""

from blendbook.plans.billing_sql import BILLING_CYCLE, LEDGER_UPDATE
from blendbook.plans.metering_sql import USAGE_METERING

RUN_CLOSEOUT = f"""
WITH runs AS (
    SELECT user_id, run_id, bool_and(coalesce(state, 'running') <> 'running') AS finished
    FROM task_instances GROUP BY ALL
),
ended_tasks AS (SELECT t.* FROM task_instances t JOIN runs USING (user_id, run_id) WHERE finished),
new_usage AS MATERIALIZED ({USAGE_METERING.replace("task_instances", "ended_tasks")}),
all_usage AS (SELECT * FROM cloud_usage UNION ALL BY NAME SELECT * FROM new_usage),
bookings AS ({LEDGER_UPDATE.replace("cloud_usage", "all_usage")}),
balances AS ({BILLING_CYCLE.replace("cloud_usage", "all_usage")}),
retries AS (
    SELECT DISTINCT user_id, run_id FROM ended_tasks GROUP BY dag_id, run_id, user_id
    HAVING bool_or(xcom.exhausted_zone <> '' OR xcom.quota_exceeded_zone <> '')
       AND coalesce(max(xcom.dag_retries) FILTER (task_id = 'publish-run-parameters'), 0) < 3
)
SELECT r.user_id, r.run_id AS workflow_id, finished,
       (SELECT count(*) FROM new_usage u WHERE u.user_id = r.user_id AND u.workflow_id = r.run_id) AS n_usage,
       b.amount AS charged, credits, retries.run_id IS NOT NULL AS retried
FROM runs r
LEFT JOIN bookings b ON b.user_id = r.user_id AND b.workflow_id = r.run_id AND status = 'booked'
LEFT JOIN balances ON balances.user_id = r.user_id
LEFT JOIN retries ON retries.user_id = r.user_id AND retries.run_id = r.run_id
"""
