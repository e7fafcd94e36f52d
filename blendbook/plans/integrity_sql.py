"""DuckDB reference queries for the integrity jobs, using brute-force all-pairs comparison."""

from blendbook.plans.ensembles_sql import VALID_PREDICTIONS_CTE

IDENTICAL_SUBMISSIONS = """
SELECT challenge, stage, round_date, user_id, min(user_id) OVER same AS first_user, count(*) OVER same AS n_users,
       n_rows
FROM (
    SELECT challenge, stage, round_date, user_id, count(*) AS n_rows,
           list({'obs_date': obs_date, 'ticker': ticker, 'pred': pred} ORDER BY obs_date, ticker, pred) AS content
    FROM predictions GROUP BY challenge, stage, round_date, user_id
)
WINDOW same AS (PARTITION BY challenge, stage, round_date, content)
QUALIFY n_users > 1
"""

CORRELATIONS_CTE = f"""
{VALID_PREDICTIONS_CTE},
correlations AS (
    SELECT challenge, a.user_id AS user_a, b.user_id AS user_b, count(*) AS n_shared,
           corr(a.pred, b.pred) AS correlation
    FROM holdout a JOIN holdout b USING (challenge, obs_date, ticker)
    WHERE a.user_id < b.user_id
    GROUP BY challenge, a.user_id, b.user_id
    HAVING count(*) >= 20 AND min(a.pred) < max(a.pred) AND min(b.pred) < max(b.pred)
)"""

CORRELATED_SUBMISSIONS = (
    f"WITH {CORRELATIONS_CTE} SELECT * FROM correlations WHERE correlation >= 0.9"
)

COPYCAT_CLUSTERS = f"""
WITH RECURSIVE {CORRELATIONS_CTE},
links AS MATERIALIZED (
    SELECT challenge, unnest([user_a, user_b]) AS user_id, unnest([user_b, user_a]) AS other
    FROM correlations WHERE correlation >= 0.99
),
reached AS (
    SELECT * FROM links
    UNION
    SELECT r.challenge, r.user_id, l.other
    FROM reached r JOIN links l ON l.challenge = r.challenge AND l.user_id = r.other
)
SELECT challenge, user_id, min(other) AS cluster_id, count(*) AS cluster_size, n_links
FROM reached JOIN (SELECT challenge, user_id, count(*) AS n_links FROM links GROUP BY ALL) USING (challenge, user_id)
GROUP BY challenge, user_id, n_links
"""
