"""DuckDB SQL equivalent of scoring with the built-in plugin model."""

PLUGIN_MODEL_SCORING = """
WITH panel AS (SELECT layer, obs_date, ticker, if(isfinite(ret_close_12w), ret_close_12w, 0) AS x FROM feature_panel),
saved AS (SELECT avg(x) AS mean, if(min(x) < max(x), stddev_pop(x), NULL) AS sd FROM panel WHERE layer = 'training')
SELECT obs_date, ticker, coalesce(1 / (1 + exp(((SELECT mean FROM saved) - x) / (SELECT sd FROM saved))), 0.5) AS pred
FROM panel
WHERE layer = if(EXISTS (SELECT 1 FROM panel WHERE layer = 'inference'), 'inference', 'evaluation')
"""
