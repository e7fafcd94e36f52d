"""DuckDB SQL reference queries for the billing jobs."""


def charge_sql(billable: str) -> str:
    return f"(ceil(({billable})::VARCHAR::DECIMAL(30, 9) * 100) * 0.01)::DECIMAL(18, 2)"


PRICED_USAGE_CTE = """
priced_usage AS (
    SELECT *, units * cost_per_unit AS cloud_cost, units * bill_per_unit AS cloud_billable
    FROM (
        SELECT *, CASE
            WHEN resource_id BETWEEN 1 AND 100 THEN uptime_seconds / 3600
            WHEN resource_id BETWEEN 101 AND 200 AND unit = 'hour' THEN uptime_seconds / 3600
            WHEN resource_id BETWEEN 101 AND 200 AND unit = 'month' THEN uptime_seconds / 100800
            WHEN resource_id = 201 THEN volume_gb
            WHEN resource_id = 301 THEN volume_gb / 1000
            WHEN resource_id = 302 THEN volume_gb / (nullif(uptime_seconds, 0)::DOUBLE * 100800)
        END AS units
        FROM cloud_usage LEFT JOIN dim_cloud_resource USING (resource_id, zone)
    )
)"""

PRICED_SANDBOX_USAGE_CTE = """
priced_sandbox AS (
    SELECT *, units * cost_per_unit AS cloud_cost, units * bill_per_unit AS cloud_billable,
           'bq_sandbox-' || strftime(start_timestamp, '%Y-%m-%d') AS workflow_id
    FROM (
        SELECT *, CASE resource_id
            WHEN 301 THEN total_bytes / 1e12
            WHEN 302 THEN total_bytes / 1e9 * trunc((epoch_us(end_timestamp) - epoch_us(start_timestamp)) / 864e8) / 30
        END AS units
        FROM bq_sandbox_usage
        LEFT JOIN dim_cloud_resource USING (resource_id)
        LEFT JOIN user_registry USING (user_email)
    )
)"""

SIGNED_LEDGER_CTE = """
signed_ledger AS (
    SELECT *, if(transaction_side, amount, -amount) AS signed_amount,
           transaction_type IN ('top-up', 'cloud-cost') AS is_credit,
           if(is_credit, signed_amount, 0) AS to_credits, if(is_credit, 0, signed_amount) AS to_wallet
    FROM user_transactions
)"""

USAGE_COSTING = f"""
WITH {PRICED_USAGE_CTE}
SELECT task_id, user_id, workflow_id, job_id, currency, cloud_cost, cloud_billable FROM priced_usage
"""

SANDBOX_COSTING = f"""
WITH {PRICED_SANDBOX_USAGE_CTE}
SELECT job_id, user_email, resource_id, zone AS price_zone, user_id, currency, cloud_cost, cloud_billable
FROM priced_sandbox
"""

LEDGER_UPDATE = f"""
WITH {PRICED_USAGE_CTE}, {PRICED_SANDBOX_USAGE_CTE},
charges AS (
    SELECT user_id, workflow_id, 'user-job' AS workflow_type, currency,
           registry_timestamp AS transaction_timestamp, {charge_sql("sum(cloud_billable)")} AS amount
    FROM priced_usage
    WHERE registry_timestamp > (
        SELECT coalesce(max(transaction_timestamp), TIMESTAMP '2000-01-01') FROM user_transactions
        WHERE workflow_type NOT IN ('bq-sandbox', 'top-up', 'prize'))
    GROUP BY user_id, workflow_id, currency, registry_timestamp
    UNION ALL
    SELECT user_id, workflow_id, 'bq-sandbox', currency, max(start_timestamp), {charge_sql("sum(cloud_billable)")}
    FROM priced_sandbox
    WHERE start_timestamp > (
        SELECT coalesce(max(transaction_timestamp), TIMESTAMP '2000-01-01') FROM user_transactions
        WHERE workflow_type = 'bq-sandbox')
    GROUP BY user_id, workflow_id, currency
),
checked AS (SELECT *, user_id IS NOT NULL AND currency IS NOT NULL AND amount IS NOT NULL AS complete FROM charges)
SELECT c.* EXCLUDE (complete), CASE
    WHEN NOT complete THEN 'incomplete'
    WHEN t.user_id IS NOT NULL OR sum(complete::INT) OVER (PARTITION BY c.user_id, c.workflow_id) > 1 THEN 'key_clash'
    ELSE 'booked' END AS status
FROM checked c LEFT JOIN user_transactions t ON t.user_id = c.user_id AND t.workflow_id = c.workflow_id
"""

CREDITS_WALLET_REFRESH = f"""
WITH {SIGNED_LEDGER_CTE}
SELECT user_id, coalesce(sum(to_credits), 0)::DECIMAL(18, 2) AS credits,
       coalesce(sum(to_wallet), 0)::DECIMAL(18, 2) AS wallet
FROM user_registry LEFT JOIN signed_ledger USING (user_id)
GROUP BY user_id
"""

BILLING_CYCLE = f"""
SELECT user_id, count(amount) AS n_booked, coalesce(sum(amount), 0)::DECIMAL(18, 2) AS charged,
       (credits - coalesce(sum(amount), 0))::DECIMAL(18, 2) AS credits, wallet
FROM ({CREDITS_WALLET_REFRESH}) b
LEFT JOIN (SELECT * FROM ({LEDGER_UPDATE}) WHERE status = 'booked') USING (user_id)
GROUP BY user_id, b.credits, wallet
"""

TOPUP_BOOKING = r"""
WITH files AS (
    SELECT object_name, updated, if(json_valid(content), content, '{}') AS body
    FROM storage_objects WHERE bucket = 'platform' AND starts_with(object_name, 'topups/')
),
payments AS (
    SELECT object_name, updated, body ->> '$.user_id' AS user_id, body ->> '$.currency' AS currency,
           body ->> '$.transaction_id' AS external_transaction_id,
           try_cast(body ->> '$.t_timestamp' AS TIMESTAMP) AS paid_at, 'topup-' || paid_at::VARCHAR AS workflow_id,
           try_cast(body ->> '$.amount' AS DECIMAL(18, 2)) AS amount
    FROM files
    WHERE json_type(body, '$.user_id') = 'VARCHAR' AND json_type(body, '$.currency') = 'VARCHAR'
      AND json_type(body, '$.transaction_id') = 'VARCHAR'
      AND json_type(body, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
      AND regexp_full_match(body ->> '$.t_timestamp', '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
),
valid AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, workflow_id ORDER BY updated, object_name) AS delivery
    FROM payments WHERE paid_at IS NOT NULL AND amount IS NOT NULL
)
SELECT object_name, v.user_id, v.workflow_id, v.currency, v.external_transaction_id,
       paid_at AS transaction_timestamp, v.amount,
       CASE WHEN delivery IS NULL THEN 'invalid'
            WHEN delivery > 1 OR t.user_id IS NOT NULL THEN 'duplicate' ELSE 'booked' END AS status
FROM files LEFT JOIN valid v USING (object_name)
LEFT JOIN user_transactions t ON t.user_id = v.user_id AND t.workflow_id = v.workflow_id
"""

RUN_CHARGES_CTE = f"""
{PRICED_USAGE_CTE},
run_charges AS (
    SELECT user_id, workflow_id, count(*) AS n_rows, max(registry_timestamp) AS transaction_timestamp,
           {charge_sql("sum(cloud_billable)")} AS amount
    FROM priced_usage WHERE cloud_billable IS NOT NULL AND currency = 'USD'
    GROUP BY user_id, workflow_id
)"""

LEDGER_LATE_USAGE_MERGE = f"""
WITH {RUN_CHARGES_CTE}
SELECT user_id, workflow_id, if(t.amount IS NULL, 'insert', 'update') AS action, t.amount AS old_amount,
       c.amount, c.transaction_timestamp
FROM run_charges c LEFT JOIN user_transactions t USING (user_id, workflow_id)
WHERE t.amount IS NULL OR (t.workflow_type = 'user-job' AND t.amount <> c.amount)
"""

LEDGER_RECONCILIATION = f"""
WITH {PRICED_USAGE_CTE}, {PRICED_SANDBOX_USAGE_CTE},
due AS (
    SELECT user_id, workflow_id, workflow_type, min(used_at) AS first_used, {charge_sql("sum(cloud_billable)")} AS expected
    FROM (
        SELECT user_id, workflow_id, 'user-job' AS workflow_type, registry_timestamp AS used_at, cloud_billable
        FROM priced_usage
        UNION ALL
        SELECT user_id, workflow_id, 'bq-sandbox', start_timestamp, cloud_billable FROM priced_sandbox
    )
    WHERE user_id IS NOT NULL AND cloud_billable IS NOT NULL
    GROUP BY user_id, workflow_id, workflow_type
),
charged AS (SELECT * FROM user_transactions WHERE workflow_type IN ('user-job', 'bq-sandbox')),
newest AS (SELECT workflow_type, max(transaction_timestamp) AS booked_until FROM charged GROUP BY workflow_type)
SELECT user_id, workflow_id, workflow_type, expected, amount AS booked, CASE
    WHEN expected <> amount THEN 'wrong_amount'
    WHEN expected IS NULL THEN 'orphan'
    WHEN amount IS NULL AND first_used <= booked_until THEN 'lost' END AS finding
FROM due FULL JOIN charged USING (user_id, workflow_id, workflow_type) LEFT JOIN newest USING (workflow_type)
WHERE finding IS NOT NULL
"""

MARGIN_ROLLUP = f"""
WITH {PRICED_USAGE_CTE}
SELECT (3 - grouping(month_start) - grouping(resource_id) - grouping(zone))::INT AS depth,
       month_start, resource_id, zone, count(*) AS n_rows, count(*) - count(cloud_billable) AS n_unpriced,
       count(DISTINCT user_id) AS n_users, coalesce(sum(cloud_cost), 0) AS cloud_cost,
       coalesce(sum(cloud_billable), 0) AS cloud_billable
FROM (SELECT *, date_trunc('month', registry_timestamp)::DATE AS month_start FROM priced_usage)
GROUP BY ROLLUP (month_start, resource_id, zone)
"""

ACCOUNT_STATEMENT = f"""
WITH {SIGNED_LEDGER_CTE}
SELECT user_id, workflow_id, transaction_timestamp, signed_amount,
       (sum(to_credits) OVER so_far)::DECIMAL(18, 2) AS credits_after,
       (sum(to_wallet) OVER so_far)::DECIMAL(18, 2) AS wallet_after
FROM signed_ledger
WINDOW so_far AS (PARTITION BY user_id ORDER BY transaction_timestamp, workflow_id)
"""

MONTHLY_STATEMENTS = f"""
WITH {SIGNED_LEDGER_CTE},
counted AS (SELECT *, date_trunc('month', transaction_timestamp)::DATE AS in_month FROM signed_ledger WHERE is_credit),
calendar AS (
    SELECT user_id, unnest(generate_series(min(in_month), DATE '2024-06-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM counted GROUP BY user_id
)
SELECT user_id, month_start, count(*) FILTER (in_month = month_start) AS n_transactions,
       sum(if(in_month < month_start, signed_amount, 0))::DECIMAL(18, 2) AS opening,
       sum(if(in_month = month_start AND transaction_type = 'top-up', signed_amount, 0))::DECIMAL(18, 2) AS topped_up,
       sum(if(in_month = month_start AND transaction_type <> 'top-up', -signed_amount, 0))::DECIMAL(18, 2) AS spent,
       sum(if(in_month <= month_start, signed_amount, 0))::DECIMAL(18, 2) AS closing
FROM calendar JOIN counted USING (user_id)
GROUP BY user_id, month_start
"""

OVERDRAWN_RUNS = f"""
WITH {SIGNED_LEDGER_CTE},
runs AS (SELECT dag_id, run_id, user_id, min(start_date) AS started_at FROM task_instances GROUP BY ALL)
SELECT dag_id, run_id, user_id, started_at, sum(signed_amount)::DECIMAL(18, 2) AS credits,
       max(transaction_timestamp) FILTER (transaction_type = 'top-up') AS last_topup_at
FROM runs JOIN signed_ledger USING (user_id)
WHERE is_credit AND transaction_timestamp <= started_at
GROUP BY dag_id, run_id, user_id, started_at
HAVING sum(signed_amount) < 0
"""
