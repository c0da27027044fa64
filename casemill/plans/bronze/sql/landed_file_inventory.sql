-- uses: dated_files
WITH judged AS (
    SELECT *, coalesce(strlen(content), 0) AS size_bytes,
           CASE WHEN starts_with(file_name, '~$') THEN 'LOCK_FILE'
                WHEN NOT is_opened THEN 'OTHER_EXTENSION'
                WHEN size_bytes = 0 THEN 'EMPTY'
                WHEN report_month IS NULL AND dataset <> 'reference' THEN 'NO_MONTH'
                ELSE 'READY' END AS status
    FROM dated_files
)
SELECT file_id, agency_id, dataset, file_name, report_month, size_bytes, status,
       (SELECT min(other.file_id) FROM judged AS other
        WHERE other.status = 'READY' AND judged.status = 'READY' AND other.file_id < judged.file_id
          AND other.agency_id = judged.agency_id AND other.dataset = judged.dataset
          AND other.content = judged.content) AS copy_of
FROM judged
