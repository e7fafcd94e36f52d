"""DuckDB reference queries for the dataset jobs."""

from blendbook.plans.datasets import NATURAL_KEYS, NULLABLE_KEYS
from blendbook.plans.uploads_sql import SPLIT_LINES_EXPR, strict_date_sql
from blendbook.sources.schemas import (
    FEATURES,
    INPUT_TABLES,
    PANEL,
    PREDICTIONS,
    TARGETS,
    Table,
)

RAW_FEATURES = f"[{', '.join(FEATURES)}]"
FILLED_FEATURES = f"list_transform({RAW_FEATURES}, lambda x: if(isfinite(x), x, 0))"

FEATURE_MATRIX = f"""
SELECT layer, obs_date, ticker, target_variable, {FILLED_FEATURES} AS features,
       ({len(FEATURES)} - len(list_filter({RAW_FEATURES}, lambda x: isfinite(x))))::INT AS n_filled
FROM feature_panel
"""

USER_SQL_LAYERS = """
SELECT layer, obs_date, ticker, max(ret_close_4w) AS momentum, count(*) OVER (PARTITION BY layer, obs_date) AS n_peers,
       rank() OVER (PARTITION BY layer, obs_date ORDER BY max(ret_close_4w) DESC) AS momentum_rank
FROM feature_panel
WHERE layer IN ('training', 'evaluation', 'inference')
  AND obs_date IS NOT NULL AND ticker IS NOT NULL AND isfinite(ret_close_4w)
GROUP BY layer, obs_date, ticker
"""

INFERENCE_BACKFILL = f"""
WITH raw AS (
    SELECT object_name, string_split(unnest({SPLIT_LINES_EXPR}[2:]), ',') AS f
    FROM storage_objects WHERE bucket = 'platform' AND regexp_full_match(object_name, 'raw/[^/]+___[^/]+[.]csv')
),
signals AS (
    SELECT DISTINCT {strict_date_sql("f[1]")} AS signal_date, f[2] AS signal_ticker
    FROM raw WHERE starts_with(object_name, 'raw/p_signals___') AND signal_date IS NOT NULL AND f[2] <> ''
),
ticker_map AS (
    SELECT DISTINCT f[1] AS price_ticker, f[2] AS signal_ticker
    FROM raw WHERE starts_with(object_name, 'raw/ticker_map___') AND f[1] <> ''
)
SELECT signal_date, signal_ticker, obs_date, ticker, {", ".join(FEATURES)}
FROM signals LEFT JOIN ticker_map USING (signal_ticker)
LEFT JOIN feature_panel ON ticker = price_ticker AND obs_date = signal_date
"""


def _column_profile_sql(
    table_name: str, source: str, numeric_columns: tuple[str, ...]
) -> str:
    return f"""
SELECT '{table_name}' AS table_name, column_name, count(cell.column_name) AS n_rows,
       count(cell.column_name) FILTER (x IS NULL OR isnan(x)) AS n_missing,
       if(column_name IN ('obs_date', 'ticker'), NULL, coalesce(sum(abs(x)) FILTER (isfinite(x)), 0)) AS abs_sum
FROM (SELECT unnest({["obs_date", "ticker", *numeric_columns]}) AS column_name)
LEFT JOIN (
    SELECT unnest({["obs_date", "ticker", *numeric_columns]}) AS column_name,
           unnest([year(obs_date), nullif(length(ticker), 0), {", ".join(numeric_columns)}]::DOUBLE[]) AS x
    FROM {source}
) cell USING (column_name)
GROUP BY column_name
"""


SAMPLE_DATA_EXPORT = "UNION ALL".join(
    [
        _column_profile_sql(
            "d_train",
            "feature_panel WHERE layer = 'training'",
            (*FEATURES, "target_variable"),
        ),
        _column_profile_sql(
            "d_holdout", "feature_panel WHERE layer = 'evaluation'", FEATURES
        ),
        _column_profile_sql(
            "d_inference", "feature_panel WHERE layer = 'inference'", FEATURES
        ),
        _column_profile_sql(
            "t_target", "targets WHERE challenge = 'stocks'", ("target_variable",)
        ),
    ]
)


def _table_profile_sql(table: Table) -> str:
    null_count_expr = " + ".join(
        f"count(*) - count({column})" for column in table.columns
    )
    return f"""
SELECT '{table.name}' AS table_name, count(*) AS n_rows, {len(table.columns)} AS n_columns,
       {null_count_expr} AS n_null_cells, count(DISTINCT ticker) AS n_tickers
FROM {table.name}
"""


WAREHOUSE_MIRROR = "UNION ALL".join(
    map(_table_profile_sql, (PANEL, TARGETS, PREDICTIONS))
)


def _violations_sql(table: Table) -> str:
    key_columns = table.key or NATURAL_KEYS[table.name]
    duplicates_sql = f"""
        SELECT count(*) - 1 AS surplus FROM {table.name} WHERE {" AND ".join(f"{c} IS NOT NULL" for c in key_columns)}
        GROUP BY {", ".join(key_columns + NULLABLE_KEYS.get(table.name, ()))} HAVING count(*) > 1"""
    return f"""
SELECT '{table.name}' AS table_name, count(*) AS n_rows,
       count(*) FILTER ({" OR ".join(f"{c} IS NULL" for c in (*key_columns, *table.required))}) AS n_incomplete,
       (SELECT count(*) FROM ({duplicates_sql})) AS n_repeated_keys,
       (SELECT coalesce(sum(surplus), 0)::BIGINT FROM ({duplicates_sql})) AS n_surplus_rows
FROM {table.name}
"""


KEY_VIOLATIONS = "UNION ALL".join(map(_violations_sql, INPUT_TABLES.values()))
