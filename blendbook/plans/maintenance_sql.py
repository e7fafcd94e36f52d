"""DuckDB reference query for the maintenance job."""

TABLE_COMPACTION = """
SELECT table_name, date_trunc('month', filed_at)::DATE AS month_start, count(*) AS n_rows
FROM (
    SELECT 'user_transactions' AS table_name, transaction_timestamp AS filed_at FROM user_transactions
    UNION ALL SELECT 'cloud_usage', registry_timestamp FROM cloud_usage
    UNION ALL SELECT 'bq_sandbox_usage', start_timestamp FROM bq_sandbox_usage
    UNION ALL SELECT 'predictions', obs_date FROM predictions
    UNION ALL SELECT 'storage_objects', updated FROM storage_objects
)
GROUP BY ALL
"""
