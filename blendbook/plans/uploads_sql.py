"""DuckDB SQL equivalents of the upload jobs."""

from blendbook.plans.scores_sql import log_loss

SPLIT_LINES_EXPR = (
    r"list_filter(string_split_regex(content, '\r?\n'), lambda line: line <> '')"
)


def strict_date_sql(expr: str) -> str:
    is_iso_date = (
        rf"regexp_full_match({expr}, '\d\d\d\d-\d\d-\d\d') AND {expr} >= '0001'"
    )
    return f"try_cast(if({is_iso_date}, {expr}, NULL) AS DATE)"


def strict_number_sql(expr: str) -> str:
    return rf"try_cast(if(regexp_full_match({expr}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), {expr}, NULL) AS DOUBLE)"


UPLOADED_LINES_CTE = f"""
uploads AS (
    SELECT bucket AS challenge, split_part(object_name, '/', 2) AS user_id, {SPLIT_LINES_EXPR} AS lines
    FROM storage_objects WHERE regexp_full_match(object_name, 'evaluation/[^/]+/predictions[.]csv')
),
typed AS (
    SELECT challenge, user_id, line_no, string_split(line, ',') AS f, {strict_date_sql("f[1]")} AS obs_date,
           nullif(f[2], '') AS ticker, {strict_number_sql("f[3]")} AS pred,
           len(f) = 3 AND (f[1] = '' OR obs_date IS NOT NULL) AND (f[3] = '' OR pred IS NOT NULL) AS fits
    FROM (
        SELECT challenge, user_id, unnest(lines[2:]) AS line, generate_subscripts(lines[2:], 1) AS line_no FROM uploads
    )
),
loaded_files AS (
    SELECT challenge, user_id, true AS loaded
    FROM uploads ANTI JOIN (SELECT * FROM typed WHERE NOT fits) USING (challenge, user_id)
    WHERE lines IS NOT NULL
),
loaded_lines AS (
    SELECT challenge, user_id, line_no, obs_date, ticker, pred FROM typed JOIN loaded_files USING (challenge, user_id)
)"""

TYPED_PREDICTION_LOAD = f"WITH {UPLOADED_LINES_CTE} SELECT * FROM loaded_lines"

SUBMISSION_EVALUATION = f"""
WITH {UPLOADED_LINES_CTE},
pairs AS (
    SELECT challenge, user_id,
           if(challenge = 'demand', abs(target_variable - pred) / greatest(abs(target_variable), pow(2, -52)),
              {log_loss("pred")}) AS loss
    FROM loaded_lines JOIN targets USING (challenge, obs_date, ticker)
    WHERE pred IS NOT NULL AND target_variable IS NOT NULL AND (challenge = 'demand' OR target_variable IN (0, 1))
)
SELECT challenge, user_id, count(f.loaded) > 0 AS loaded, if(challenge = 'demand', 'MAPE', 'log_loss') AS metric,
       count(loss) AS n_matched, avg(loss) AS score
FROM (SELECT challenge, user_id FROM uploads)
LEFT JOIN loaded_files f USING (challenge, user_id) LEFT JOIN pairs USING (challenge, user_id)
GROUP BY challenge, user_id
"""

PREDICTION_FOLDER_SCAN = f"""
WITH files AS (
    SELECT bucket AS challenge, split_part(object_name, '/', 2) AS user_id, {SPLIT_LINES_EXPR} AS lines
    FROM storage_objects WHERE regexp_full_match(object_name, 'evaluation/[^/]+/[^/]+')
    QUALIFY row_number() OVER (PARTITION BY challenge, user_id ORDER BY object_name DESC) = 1
),
data_lines AS (
    SELECT challenge, user_id, string_split(lines[1], ',') AS names, string_split(unnest(lines[2:]), ',') AS f
    FROM files
    WHERE EXISTS (
        SELECT 1 FROM user_registry u JOIN storage_objects o ON o.bucket = u.bucket_id
        WHERE u.user_id = files.user_id AND starts_with(o.object_name, files.challenge || '/active/'))
)
SELECT challenge, user_id, {strict_date_sql("f[list_position(names, 'OBS_DATE')]")} AS obs_date,
       nullif(f[list_position(names, 'Ticker')], '') AS ticker,
       {strict_number_sql("f[list_position(names, 'pred')]")} AS pred
FROM data_lines
WHERE list_sort(list_filter(names, lambda n: n IN ('OBS_DATE', 'Ticker', 'pred'))) = ['OBS_DATE', 'Ticker', 'pred']
  AND obs_date IS NOT NULL
"""

PREDICTION_KEY_GUARD = """
SELECT challenge, stage, round_date, user_id, count(*) AS n_rows,
       count(*) FILTER (obs_date IS NULL OR ticker IS NULL OR pred IS NULL OR isnan(pred)) AS n_incomplete,
       count(*) FILTER (obs_date IS NOT NULL AND ticker IS NOT NULL AND occurrence = 2) AS n_repeated_keys,
       count(*) FILTER (challenge <> 'demand' AND NOT isnan(pred) AND (pred < 0 OR pred > 1)) AS n_out_of_range,
       n_incomplete + n_repeated_keys + n_out_of_range = 0 AS accepted
FROM (
    SELECT *, row_number() OVER (PARTITION BY challenge, stage, round_date, user_id, obs_date, ticker) AS occurrence
    FROM predictions
)
GROUP BY challenge, stage, round_date, user_id
"""

ARTIFACT_QUALITY_ASSURANCE = f"""
WITH objects AS (
    SELECT bucket AS challenge, split_part(object_name, '/', 2) AS user_id, {SPLIT_LINES_EXPR} AS lines,
           if(len(string_split(object_name, '.')) = 2, split_part(object_name, '/', 1), '') AS folder
    FROM storage_objects WHERE regexp_matches(object_name, '^(artifacts|evaluation)/[^/]+/')
),
checked AS (
    SELECT *, coalesce(lines[1], '') AS header, len(list_filter(lines[2:], lambda line:
        len(list_filter(string_split(line, ',')[:3], lambda f: f NOT IN ('', 'NA', 'NaN', 'null'))) < 3)) AS n_gaps
    FROM objects
)
SELECT challenge, user_id, count(*) FILTER (folder = 'artifacts') AS n_models,
       count(*) FILTER (folder = 'evaluation') AS n_files,
       concat_ws(',',
           if(n_models < 1, 'process.artifact_count', NULL),
           if(n_files <> 1, 'transform.artifact_count', NULL),
           if(bool_or(folder = 'evaluation' AND header <> 'OBS_DATE,Ticker,pred'), 'transform.column_names', NULL),
           if(bool_or(folder = 'evaluation' AND (header = '' OR n_gaps > 0)), 'transform.column_not_null', NULL),
           if(bool_or(folder = 'evaluation' AND len(string_split(header, ',')) <> 3),
              'transform.number_of_columns', NULL)
       ) AS issues,
       issues = '' AS certified
FROM checked GROUP BY challenge, user_id
"""
