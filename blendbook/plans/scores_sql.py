"""DuckDB SQL equivalents of the scoring jobs."""


def log_loss(pred: str) -> str:
    return (
        f"-ln(least(greatest(if(target_variable = 1, {pred}, 1 - ({pred})), 1e-15), 1))"
    )


PAIRS_CTE = f"""
pairs AS (
    SELECT *, {log_loss("pred")} AS loss
    FROM predictions JOIN targets USING (challenge, obs_date, ticker)
    WHERE challenge IN ('stocks', 'trial') AND isfinite(pred) AND target_variable IN (0, 1)
)"""

EVAL_LOG_LOSS = f"""
WITH {PAIRS_CTE}
SELECT challenge, user_id, count(loss) AS n_matched, avg(loss) AS log_loss
FROM (SELECT DISTINCT challenge, user_id, stage FROM predictions) LEFT JOIN pairs USING (challenge, user_id, stage)
WHERE challenge IN ('stocks', 'trial') AND stage = 'evaluation'
GROUP BY challenge, user_id
"""

EVAL_MAPE = """
WITH forecasts AS (SELECT * FROM predictions WHERE challenge = 'demand' AND stage = 'evaluation'),
pairs AS (
    SELECT * FROM forecasts JOIN targets USING (challenge, obs_date, ticker)
    WHERE isfinite(pred) AND target_variable IS NOT NULL
)
SELECT user_id, count(pred) AS n_matched, count(*) FILTER (target_variable = 0) AS n_zero_targets,
       avg(abs(target_variable - pred) / greatest(abs(target_variable), pow(2, -52))) AS mape
FROM (SELECT DISTINCT user_id FROM forecasts) LEFT JOIN pairs USING (user_id)
GROUP BY user_id
"""

PLUGIN_METRIC_AUC = f"""
WITH {PAIRS_CTE},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY challenge, user_id ORDER BY pred)
              + (count(*) OVER (PARTITION BY challenge, user_id, pred) - 1) / 2 AS mid_rank
    FROM pairs WHERE stage = 'evaluation'
)
SELECT challenge, user_id, count(*) FILTER (target_variable = 1) AS n_positive,
       count(*) FILTER (target_variable = 0) AS n_negative,
       (sum(mid_rank * target_variable) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
FROM ranked GROUP BY challenge, user_id
"""

ROUND_SCORES = f"""
WITH {PAIRS_CTE}
SELECT challenge, round_date, user_id, count(*) AS n_matched, avg(loss) AS log_loss,
       rank() OVER (PARTITION BY challenge, round_date ORDER BY round(avg(loss), 9)) AS place
FROM pairs WHERE stage = 'inference' AND round_date IS NOT NULL
GROUP BY challenge, round_date, user_id
"""

HOLDOUT_LIVE_GAP = f"""
WITH {PAIRS_CTE},
stages AS (SELECT challenge, user_id, stage, count(*) AS n, avg(loss) AS loss FROM pairs GROUP BY ALL)
SELECT challenge, user_id, h.n AS n_holdout, h.loss AS holdout_loss, l.n AS n_live, l.loss AS live_loss,
       round(h.loss, 6) < 0.693147 AND round(l.loss, 6) > 0.693147 AS overfitted
FROM stages h JOIN stages l USING (challenge, user_id)
WHERE h.stage = 'evaluation' AND l.stage = 'inference'
"""

PREDICTION_CALIBRATION = f"""
WITH {PAIRS_CTE}
SELECT challenge, user_id, least(floor(pred * 10), 9)::INT AS band, count(*) AS n_matched, avg(pred) AS mean_pred,
       avg(target_variable) AS positive_rate, avg(pow(pred - target_variable, 2)) AS brier
FROM pairs WHERE stage = 'inference' AND pred BETWEEN 0 AND 1
GROUP BY challenge, user_id, band
"""

PREDICTION_COVERAGE = """
WITH perimeter AS (
    SELECT DISTINCT obs_date, ticker FROM feature_panel WHERE layer = 'inference' AND ticker IS NOT NULL
),
files AS (
    SELECT challenge, round_date, user_id, count(DISTINCT r.ticker) FILTER (pred BETWEEN 0 AND 1) AS n_covered,
           count(*) - count(r.ticker) AS n_outside
    FROM predictions p
    LEFT JOIN perimeter r ON r.obs_date = p.obs_date AND r.obs_date = p.round_date AND r.ticker = p.ticker
    WHERE challenge IN ('stocks', 'trial') AND stage = 'inference' AND round_date IS NOT NULL
    GROUP BY challenge, round_date, user_id
)
SELECT challenge, round_date, user_id, coalesce(n, 0) AS n_expected, n_covered, n_expected - n_covered AS n_missing,
       n_outside
FROM files LEFT JOIN (SELECT obs_date AS round_date, count(*) AS n FROM perimeter GROUP BY ALL) USING (round_date)
"""

PARTICIPATION_STREAKS = """
WITH joined AS (
    SELECT *, dense_rank() OVER (PARTITION BY challenge ORDER BY round_date)
              - row_number() OVER (PARTITION BY challenge, user_id ORDER BY round_date) AS streak,
           round_date = max(round_date) OVER (PARTITION BY challenge) AS is_latest
    FROM (
        SELECT DISTINCT challenge, user_id, round_date FROM predictions
        WHERE stage = 'inference' AND round_date IS NOT NULL
    )
)
SELECT challenge, user_id, count(*) AS n_rounds, min(round_date) AS first_round, max(round_date) AS last_round,
       max(size) AS longest_streak, max(if(is_latest, size, 0)) AS current_streak
FROM (SELECT *, count(*) OVER (PARTITION BY challenge, user_id, streak) AS size FROM joined)
GROUP BY challenge, user_id
"""
