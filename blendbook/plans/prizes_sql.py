"""DuckDB SQL equivalents of the prize jobs."""

from blendbook.plans.uploads_sql import strict_date_sql

PRIZES_CTE = """
prizes AS (
    SELECT *, 'prize-' || strftime(ref_date, '%Y-%m-%d') AS workflow_id,
           round(prize_percentage * 50, 2)::DECIMAL(18, 2) AS amount
    FROM prize_assignment
)"""

PRIZE_PAYOUT = f"""
WITH {PRIZES_CTE}
SELECT ref_date, problem_id, user_id, workflow_id, amount,
       if(row_number() OVER (PARTITION BY ref_date, user_id ORDER BY problem_id) = 1, 'booked', 'key_clash') AS status
FROM prizes ANTI JOIN user_transactions USING (workflow_id)
"""

PRIZE_POOL_AUDIT = f"""
WITH {PRIZES_CTE},
accounts AS (
    SELECT workflow_id, coalesce(due, 0) AS due, coalesce(amount, 0) AS paid
    FROM (SELECT workflow_id, user_id, sum(amount) AS due FROM prizes GROUP BY ALL)
    FULL JOIN (SELECT * FROM user_transactions WHERE transaction_type = 'prize') USING (workflow_id, user_id)
)
SELECT ref_date, pool::DECIMAL(18, 2) AS pool_total, sum(due)::DECIMAL(18, 2) AS due_total,
       sum(paid)::DECIMAL(18, 2) AS paid_total, count(*) FILTER (paid < due) AS n_underpaid,
       count(*) FILTER (paid > due) AS n_overpaid
FROM (SELECT ref_date, workflow_id, 50 * count(DISTINCT problem_id) AS pool FROM prizes GROUP BY ref_date, workflow_id)
JOIN accounts USING (workflow_id)
GROUP BY ref_date, pool
"""

LEADERBOARD_REFRESH = f"""
WITH latest AS (
    SELECT user_id, amount, {strict_date_sql("substr(workflow_id, 7)")} AS ref_date
    FROM user_transactions WHERE transaction_type = 'prize'
    QUALIFY rank() OVER (ORDER BY substr(workflow_id, 7) DESC) = 1
)
SELECT user_id, username, problem_id AS challenge, ref_date, prize_percentage AS weight, amount AS prize
FROM latest JOIN user_registry USING (user_id) LEFT JOIN prize_assignment USING (user_id, ref_date)
ORDER BY prize DESC
"""

LEADERBOARD_HISTORY = f"""
WITH {PRIZES_CTE}
SELECT problem_id, ref_date, user_id, place, lag(place) OVER career AS previous_place,
       (sum(amount) OVER career)::DECIMAL(18, 2) AS total_prize
FROM (SELECT *, rank() OVER (PARTITION BY problem_id, ref_date ORDER BY prize_percentage DESC) AS place FROM prizes)
WINDOW career AS (PARTITION BY problem_id, user_id ORDER BY ref_date)
"""
