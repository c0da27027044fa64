WITH RECURSIVE chains AS (
    SELECT run_id AS root_run_id, agency_id, job_name, started_at, run_id, status, ended_at, 0::BIGINT AS depth
    FROM job_runs
    WHERE retry_of IS NULL OR retry_of NOT IN (SELECT run_id FROM job_runs)
    UNION ALL
    SELECT root_run_id, chains.agency_id, chains.job_name, chains.started_at, retry.run_id, retry.status,
           retry.ended_at, depth + 1
    FROM chains JOIN job_runs AS retry ON retry.retry_of = chains.run_id
)
SELECT root_run_id, agency_id, job_name, count(*) AS attempts, max(depth) AS max_depth,
       min(ended_at) FILTER (status = 'SUCCESS') AS recovered_at,
       (epoch_us(recovered_at) - epoch_us(started_at)) // 1000000 AS recovery_seconds
FROM chains
GROUP BY root_run_id, agency_id, job_name, started_at
HAVING attempts > 1
