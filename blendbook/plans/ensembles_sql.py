"""DuckDB reference queries for the ensemble jobs, computed on the dense user-by-target matrix."""

from blendbook.plans.scores_sql import log_loss
from blendbook.plans.uploads_sql import strict_date_sql

VALID_PREDICTIONS_CTE = """
usable_rows AS (SELECT * FROM predictions WHERE obs_date IS NOT NULL AND ticker IS NOT NULL AND pred BETWEEN 0 AND 1),
holdout AS (
    SELECT challenge, user_id, obs_date, ticker, if(min(pred) = max(pred), min(pred), avg(pred)) AS pred
    FROM usable_rows WHERE stage = 'evaluation' AND challenge IN ('stocks', 'trial')
    GROUP BY challenge, user_id, obs_date, ticker
),
live AS (
    SELECT challenge, round_date, user_id, obs_date, ticker, avg(pred) AS pred
    FROM usable_rows WHERE stage = 'inference' GROUP BY ALL
)"""

CASES_CTE = f"""
{VALID_PREDICTIONS_CTE},
cases AS MATERIALIZED (
    SELECT *, obs_date AS round_date, row_number() OVER () AS case_id FROM targets WHERE target_variable IN (0, 1)
),
holdout_cases AS (
    SELECT cases.* FROM cases
    JOIN (SELECT challenge, min(obs_date) AS since, max(obs_date) AS until FROM holdout GROUP BY ALL) USING (challenge)
    WHERE obs_date BETWEEN since AND until
),
holdout_matrix AS (
    SELECT *, coalesce(pred, 0.5) AS filled, if(target_variable = 1, filled, 1 - filled) AS q
    FROM holdout_cases JOIN (SELECT DISTINCT challenge, user_id FROM holdout) USING (challenge)
    LEFT JOIN holdout USING (challenge, user_id, obs_date, ticker)
),
shares AS (
    SELECT problem_id AS challenge, ref_date AS round_date, user_id, prize_percentage::DOUBLE AS weight
    FROM prize_assignment
),
share_matrix AS (
    SELECT *, 0.5 + sum(term) OVER (PARTITION BY case_id) AS blend
    FROM (
        SELECT *, coalesce(pred, 0.5) AS filled, weight * (filled - 0.5) AS term
        FROM cases JOIN shares USING (challenge, round_date)
        LEFT JOIN live USING (challenge, round_date, user_id, obs_date, ticker)
    )
)"""

HOLDOUT_TARGETS = f"""
WITH {CASES_CTE}
SELECT challenge, obs_date, ticker, target_variable, count(*) AS copies FROM holdout_cases GROUP BY ALL
"""

PREDICTION_MATRIX = f"""
WITH {CASES_CTE}
SELECT challenge, obs_date, ticker, target_variable, count(pred) AS n_present, count(*) - count(pred) AS n_filled,
       avg(filled) AS mean_pred, min(filled) AS min_pred, max(filled) AS max_pred
FROM holdout_matrix
WHERE ticker IS NOT NULL
  AND case_id IN (SELECT min(case_id) FROM cases GROUP BY challenge, obs_date, ticker, target_variable)
GROUP BY challenge, obs_date, ticker, target_variable
"""


def _blend_sql(step: int) -> str:
    return f"SELECT case_id, sum(weight * q) AS m FROM cells JOIN weights_{step} USING (user_id) GROUP BY case_id"


def _update_step_sql(step: int) -> str:
    return f"""
weights_{step + 1} AS MATERIALIZED (
    SELECT user_id, coalesce(weight * ratio / sum(weight * ratio) OVER (), weight) AS weight
    FROM weights_{step} LEFT JOIN (
        SELECT user_id, sum(q / m) AS ratio FROM cells JOIN ({_blend_sql(step)}) USING (case_id) WHERE m > 0 GROUP BY ALL
    ) USING (user_id)
)"""


METAMODEL_EM_STEPS = f"""
WITH {CASES_CTE},
cells AS MATERIALIZED (SELECT case_id, user_id, q FROM holdout_matrix WHERE challenge = 'stocks'),
weights_0 AS (SELECT user_id, 1 / count(*) OVER () AS weight FROM cells GROUP BY user_id),
{",".join(map(_update_step_sql, range(10)))}
SELECT user_id, weight, (SELECT avg(-ln(greatest(m, 1e-15))) FROM ({_blend_sql(10)})) AS fit_loss FROM weights_10
"""

METAMODEL_WEIGHTS_LOAD = f"""
WITH documents AS (
    SELECT bucket AS problem_id, {strict_date_sql("split_part(object_name, '/', 2)")} AS ref_date,
           if(json_valid(content), content, '{{}}') AS body
    FROM storage_objects WHERE regexp_full_match(object_name, 'metamodel/[^/]+/metamodel[.]json')
),
entries AS (
    SELECT problem_id, ref_date, unnest(json_keys(body, '$.weights')) AS user_id,
           unnest(json_extract(body, '$.weights.*')) AS entry,
           generate_subscripts(json_keys(body, '$.weights'), 1) AS written,
           try_cast((body -> '$.performance')::VARCHAR AS DOUBLE) AS performance
    FROM documents WHERE ref_date IS NOT NULL AND json_type(body, '$.weights') = 'OBJECT'
)
SELECT problem_id, ref_date, user_id, try_cast(entry::VARCHAR AS DOUBLE) AS weight, performance
FROM entries
QUALIFY bool_and(weight IS NOT NULL) OVER (PARTITION BY problem_id, ref_date)
    AND row_number() OVER (PARTITION BY problem_id, ref_date, user_id ORDER BY written DESC) = 1
"""

METAMODEL_SCORE = f"""
SELECT challenge, round_date, obs_date, ticker, count(said) AS n_models, coalesce(sum(weight * said), 0) AS pred
FROM (
    SELECT challenge, round_date, user_id, obs_date, ticker, avg(pred) FILTER (isfinite(pred)) AS said
    FROM predictions WHERE stage = 'inference' AND obs_date IS NOT NULL AND ticker IS NOT NULL GROUP BY ALL
) p
JOIN ({METAMODEL_WEIGHTS_LOAD}) w ON problem_id = challenge AND ref_date = round_date AND w.user_id = p.user_id
GROUP BY challenge, round_date, obs_date, ticker
"""

METAMODEL_CONTRIBUTION = f"""
WITH {CASES_CTE}
SELECT challenge AS problem_id, round_date AS ref_date, user_id, count(pred) AS n_predicted,
       avg({log_loss("blend")}) AS blend_loss, avg({log_loss("blend - term")}) AS loss_without
FROM share_matrix GROUP BY challenge, round_date, user_id
"""

METAMODEL_OPTIMALITY_GAP = f"""
WITH {CASES_CTE}
SELECT challenge AS problem_id, round_date AS ref_date, count(*) AS n_users, max(loss) AS blend_loss,
       max(ratio) AS best_ratio
FROM (
    SELECT challenge, round_date, avg({log_loss("blend")}) AS loss,
           avg(if(target_variable = 1, filled, 1 - filled) * exp({log_loss("blend")})) AS ratio
    FROM share_matrix GROUP BY challenge, round_date, user_id
)
GROUP BY challenge, round_date
"""

METAMODEL_BACKTEST = f"""
WITH {CASES_CTE},
rounds AS (
    SELECT r.challenge, r.round_date, n_users, max(s.round_date) AS weights_date
    FROM (SELECT challenge, round_date, count(DISTINCT user_id) AS n_users FROM live GROUP BY ALL) r
    JOIN shares s ON s.challenge = r.challenge AND s.round_date < r.round_date
    GROUP BY ALL
),
blends AS (
    SELECT challenge, round_date, weights_date, target_variable,
           0.5 + coalesce(sum(weight * (pred - 0.5)), 0) AS carried,
           0.5 + coalesce(sum((pred - 0.5) / n_users), 0) AS even
    FROM cases JOIN rounds USING (challenge, round_date)
    LEFT JOIN live USING (challenge, round_date, obs_date, ticker)
    LEFT JOIN (SELECT challenge, round_date AS weights_date, user_id, weight FROM shares)
        USING (challenge, weights_date, user_id)
    GROUP BY challenge, round_date, weights_date, case_id, target_variable
)
SELECT challenge, round_date, weights_date, count(*) AS n_cases, avg({log_loss("carried")}) AS carried_loss,
       avg({log_loss("even")}) AS equal_loss
FROM blends GROUP BY challenge, round_date, weights_date
"""
