"""DuckDB SQL batch queries that compute the final state of the billing streams from the full tables."""

from blendbook.plans.billing_sql import SIGNED_LEDGER_CTE, RUN_CHARGES_CTE
from blendbook.plans.metering_sql import SANDBOX_JOBS_CTE, seconds
from blendbook.plans.operations_sql import CREATED_RESOURCES_CTE

STREAM_LEDGER = f"""
WITH {RUN_CHARGES_CTE}
SELECT * FROM run_charges ANTI JOIN user_transactions USING (user_id, workflow_id)
"""

STREAM_BALANCES = f"""
WITH {SIGNED_LEDGER_CTE}
SELECT user_id, sum(to_credits)::DECIMAL(18, 2) AS credits, sum(to_wallet)::DECIMAL(18, 2) AS wallet,
       count(*) AS n_transactions, last(workflow_id ORDER BY transaction_timestamp, workflow_id) AS last_workflow_id
FROM signed_ledger GROUP BY user_id
"""

STREAM_SANDBOX_DAILY = f"""
WITH {SANDBOX_JOBS_CTE}
SELECT created::DATE AS usage_date, user_email, count(*) AS n_jobs, sum(billed)::BIGINT AS billed_bytes,
       max(created) AS last_created
FROM sandbox_jobs GROUP BY usage_date, user_email
"""

STREAM_RESOURCE_UPTIME = f"""
WITH {CREATED_RESOURCES_CTE}
SELECT dag_id, run_id, create_task, c.user_id, zone, {seconds("created_at", "end_date")} AS uptime_seconds
FROM created_resources c JOIN deletions USING (dag_id, run_id, delete_task)
WHERE state = 'success' AND end_date IS NOT NULL
"""
