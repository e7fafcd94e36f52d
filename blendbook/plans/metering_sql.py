"""DuckDB reference queries for the metering jobs."""

NOW = "TIMESTAMP '2024-07-01'"


def seconds(start: str, end: str) -> str:
    return f"ceil((epoch_us({end}) - epoch_us({start})) / 1e6)::BIGINT"


RESOURCE_UPTIME = f"""
WITH wanted AS (
    SELECT dag_id, run_id, user_id,
           unnest(['user-disk', 'user-disk-prep', 'vault-compute', 'extraction-compute']) AS usage_name,
           unnest(['create-user-disk', 'create-disk-prep-vm', 'create-vault-vm', 'create-data-extraction-vm']) AS opens,
           unnest(['delete-user-disk', 'delete-disk-prep-vm', 'delete-vault-vm', 'delete-extraction-vm']) AS closes
    FROM (SELECT DISTINCT dag_id, run_id, user_id FROM task_instances)
),
found AS (
    SELECT w.*, c.xcom.zone AS zone, d.task_id IS NOT NULL AS closed,
           {seconds(f"coalesce(c.end_date, {NOW})", f"coalesce(d.end_date, {NOW})")} AS uptime,
           if(usage_name = 'user-disk', c.xcom.disk_type || '-' || c.xcom.disk_size,
              c.xcom.machine_type) AS resource_desc
    FROM wanted w
    LEFT JOIN task_instances c ON (c.dag_id, c.run_id, c.user_id, c.task_id) = (w.dag_id, w.run_id, w.user_id, opens)
    LEFT JOIN task_instances d ON (d.dag_id, d.run_id, d.user_id, d.task_id) = (w.dag_id, w.run_id, w.user_id, closes)
),
named AS (
    SELECT *, closed AND zone IS NOT NULL AND id IS NOT NULL AS known
    FROM found
    LEFT JOIN (SELECT resource_desc, min(resource_id) AS id FROM dim_cloud_resource GROUP BY ALL) USING (resource_desc)
)
SELECT dag_id, run_id AS workflow_id, user_id, usage_name AS task_id, if(known, id, 1) AS resource_id,
       if(known, zone, 'no zone') AS zone, if(known, uptime, 0) AS uptime_seconds
FROM named
"""

TRANSFER_METERING = r"""
WITH endings AS (
    SELECT *, trim(replace(string_split(transfer_log, '/')[-1], chr(10), ''), ' ' || chr(9) || chr(13))[:-2] AS size,
           coalesce(regexp_full_match(size, '\d+(\.\d+)? (GiB|MiB|KiB|B)'), false) AS parsed
    FROM task_instances
    WHERE regexp_full_match(task_id, 'sync-(repo|code|output|logs|(train|eval|inference)-data-gcs-disk)')
)
SELECT dag_id, run_id AS workflow_id, user_id, task_id, 201::BIGINT AS resource_id, 'all' AS zone,
       round(if(isfinite(duration), duration, 0))::BIGINT AS uptime_seconds, parsed,
       if(parsed, try_cast(split_part(size, ' ', 1) AS DOUBLE) / CASE split_part(size, ' ', 2)
           WHEN 'GiB' THEN 1 WHEN 'MiB' THEN 1e3 WHEN 'KiB' THEN 1e6 ELSE 1e9 END, 0) AS volume_gb
FROM endings
"""

QUERY_JOB_METERING = rf"""
WITH listed AS (
    SELECT dag_id, run_id, user_id, task_id, unnest(jobs) AS job, generate_subscripts(jobs, 1) AS entry
    FROM task_instances
    WHERE regexp_full_match(task_id, 'bq-execution-(train|eval|inference)')
       OR regexp_full_match(task_id, 'sync-(train|eval|inference)-data(-user)?-bq-gcs')
),
started AS (
    SELECT *, regexp_replace(job.job_id, '[\n''"]', '', 'g') AS job_id FROM listed
    QUALIFY row_number() OVER (PARTITION BY dag_id, run_id, task_id, job_id ORDER BY entry) = 1
)
SELECT dag_id, run_id AS workflow_id, user_id,
       regexp_replace(task_id, 'sync-(\w+)-data(-user)?-bq-gcs', 'bq-extraction-\1\2') AS task_id,
       job_id, 301::BIGINT AS resource_id, location AS zone, {seconds("created", "ended")} AS uptime_seconds,
       if(starts_with(started.task_id, 'bq-'), total_bytes_billed, job.num_bytes) / 1e9 AS volume_gb
FROM started JOIN (SELECT DISTINCT * FROM warehouse_jobs) USING (job_id)
"""

USAGE_METERING = f"""
WITH candidates AS (
    SELECT task_id, user_id, workflow_id, coalesce(job_id, '#') AS job_id, {NOW} AS registry_timestamp,
           resource_id, zone, uptime_seconds, volume_gb
    FROM (({RESOURCE_UPTIME}) UNION ALL BY NAME ({TRANSFER_METERING}) UNION ALL BY NAME ({QUERY_JOB_METERING}))
)
SELECT * FROM candidates ANTI JOIN cloud_usage USING (task_id, user_id, workflow_id, job_id)
QUALIFY count(*) OVER (PARTITION BY task_id, user_id, workflow_id, job_id) = 1 AND uptime_seconds IS NOT NULL
"""

SANDBOX_JOBS_CTE = """
sandbox_jobs AS (
    SELECT DISTINCT *, if(job_type = 'copy', 0, coalesce(total_bytes_billed, 0)) AS billed
    FROM warehouse_jobs
    WHERE state = 'done' AND user_email NOT IN ('scheduler@backend.example', 'operator@backend.example')
)"""

SANDBOX_METERING = f"""
WITH {SANDBOX_JOBS_CTE},
candidates AS (
    SELECT job_id, user_email, location, 301::BIGINT AS resource_id, created AS start_timestamp,
           ended AS end_timestamp, billed AS total_bytes
    FROM sandbox_jobs
    UNION ALL
    SELECT job_id, user_email, table_info.location, 302, table_info.created, table_info.expires, table_info.num_bytes
    FROM sandbox_jobs WHERE NOT (starts_with(destination, 'anon') AND length(destination) = 44)
)
SELECT * FROM candidates ANTI JOIN bq_sandbox_usage USING (job_id, user_email, resource_id)
WHERE location IS NOT NULL AND start_timestamp IS NOT NULL AND end_timestamp IS NOT NULL AND total_bytes IS NOT NULL
"""

SANDBOX_STORAGE_DAILY = """
SELECT user_email, midnight::DATE AS usage_date, count(*) AS n_tables, sum(total_bytes)::BIGINT AS stored_bytes
FROM bq_sandbox_usage
JOIN generate_series(TIMESTAMP '2024-04-01', TIMESTAMP '2024-06-30', INTERVAL 1 DAY) AS period(midnight)
  ON start_timestamp <= midnight AND midnight < end_timestamp
WHERE resource_id = 302
GROUP BY user_email, midnight
"""
