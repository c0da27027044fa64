-- Every row of a processing report with its section and role, found by reading from the top.
WITH trimmed AS (
    SELECT agency_id, source_file, row_idx, report_month,
           regexp_replace(COLUMNS('^c[0-3]$'), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')
    FROM timeliness_bronze
), titled AS (
    SELECT *, 'food benefits applications' IN (lower(c0), lower(c1), lower(c2), lower(c3)) AS opens_applications,
           'food benefits redeterminations' IN (lower(c0), lower(c1), lower(c2), lower(c3)) AS opens_redeterminations,
           [c0, c1, c2, c3] = ['Region', 'Disposed', 'Timely', 'Percent'] AS is_header
    FROM trimmed
), sectioned AS (
    SELECT *, last_value(CASE WHEN opens_applications THEN 'Applications'
                              WHEN opens_redeterminations THEN 'Redeterminations' END IGNORE NULLS)
                  OVER (PARTITION BY agency_id, source_file ORDER BY row_idx) AS processing_type
    FROM titled
), headed AS (
    SELECT *, row_idx > min(row_idx) FILTER (is_header AND processing_type IS NOT NULL)
                  OVER (PARTITION BY agency_id, source_file, processing_type) AS is_below_header
    FROM sectioned
), totalled AS (
    SELECT *, min(row_idx) FILTER (is_below_header AND upper(c0) = 'TOTAL')
                  OVER (PARTITION BY agency_id, source_file, processing_type) AS total_row
    FROM headed
)
SELECT *,
       CASE WHEN row_idx = total_row THEN 'total'
            WHEN is_below_header AND (total_row IS NULL OR row_idx < total_row)
             AND upper(c0) NOT IN ('', 'REGION') AND replace(upper(c0), ' ', '') NOT IN ('(BLANK)', 'UNKNOWN')
             AND NOT regexp_matches(upper(c0), '^(NOTE|DEFINITION)')
             AND NOT regexp_matches(upper(c1), '^(NOTE|DEFINITION)') THEN 'detail' END AS role,
       max(report_month) OVER (PARTITION BY agency_id, source_file) AS reporting_month
FROM totalled
