"""DuckDB SQL reference queries for the platform bots that have closed-form results."""

from blendbook.plans.datasets_sql import FILLED_FEATURES

CLASS_PRIORS = """
SELECT target_variable, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share
FROM feature_panel WHERE layer = 'training' AND target_variable IS NOT NULL
GROUP BY target_variable
"""

PRIOR_MODEL = """
WITH labels AS (SELECT target_variable FROM feature_panel WHERE layer = 'training' AND target_variable IN (0, 1))
SELECT obs_date, ticker, (SELECT count(*) FROM labels) AS n_train,
       (SELECT count(*) FROM labels WHERE target_variable = 1) AS n_positive,
       (SELECT avg(target_variable) FROM labels) AS pred
FROM feature_panel WHERE layer = 'evaluation'
"""

SIGMOID_SGD_MODEL = f"""
WITH cells AS MATERIALIZED (
    SELECT id, layer, obs_date, ticker, target_variable AS y, unnest(inputs) AS x, generate_subscripts(inputs, 1) AS j
    FROM (SELECT *, row_number() OVER () AS id, list_prepend(1, {FILLED_FEATURES}) AS inputs FROM feature_panel)
),
training AS (SELECT * FROM cells WHERE layer = 'training' AND y IN (0, 1)),
first_gradient AS (SELECT j, avg((0.5 - y) * x) AS g1 FROM training GROUP BY j),
fitted AS (SELECT id, 1 / (1 + exp(sum(0.001 * g1 * x))) AS p FROM training JOIN first_gradient USING (j) GROUP BY id),
second_gradient AS (SELECT j, avg((p - y) * x) AS g2 FROM training JOIN fitted USING (id) GROUP BY j)
SELECT obs_date, ticker, 1 / (1 + exp(coalesce(sum(0.001 * (1.9 * g1 + g2) * x), 0))) AS pred
FROM cells LEFT JOIN first_gradient USING (j) LEFT JOIN second_gradient USING (j)
WHERE layer = 'evaluation'
GROUP BY id, obs_date, ticker
"""
