WITH observed AS (
    SELECT agency_id, check_name, run_timestamp AS moment, max(list_position(['PASS', 'WARN', 'FAIL'], status)) AS level
    FROM monitoring_results
    WHERE check_name IS NOT NULL AND run_timestamp IS NOT NULL AND status IN ('PASS', 'WARN', 'FAIL')
    GROUP BY ALL
), linked AS (
    SELECT *, lag(level, 1, 1) OVER in_time = 1 AS follows_pass, lead(moment) OVER in_time AS next_moment
    FROM observed
    WINDOW in_time AS (PARTITION BY agency_id, check_name ORDER BY moment)
), numbered AS (
    SELECT *,
           count(*) FILTER (follows_pass) OVER (PARTITION BY agency_id, check_name ORDER BY moment) AS incident_number
    FROM linked
    WHERE level > 1
)
SELECT agency_id, check_name, incident_number, min(moment) AS started_at, max(moment) AS last_seen_at,
       count(*) AS observations, if(max(level) = 3, 'FAIL', 'WARN') AS worst_status,
       last(next_moment ORDER BY moment) AS resolved_at
FROM numbered
GROUP BY ALL
