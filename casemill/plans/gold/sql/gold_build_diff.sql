-- uses: processing_facts
SELECT agency_id, region_key, month_key, processing_type, disposed_count, timely_count,
       count(*) FILTER (loaded_at < TIMESTAMP '2025-01-10') AS trusted_copies,
       count(*) FILTER (loaded_at = latest) AS candidate_copies
FROM (SELECT *, max(loaded_at) OVER (PARTITION BY agency_id, month_key) AS latest FROM processing_facts)
GROUP BY ALL
HAVING trusted_copies <> candidate_copies
