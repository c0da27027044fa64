-- uses: report_lines
SELECT agency_id, source_file, count(DISTINCT report_month) AS month_count,
       count(*) FILTER (opens_applications) AS applications_titles,
       count(*) FILTER (opens_redeterminations) AS redeterminations_titles,
       CASE WHEN month_count > 1 THEN 'MULTIPLE_MONTHS'
            WHEN greatest(applications_titles, redeterminations_titles) > 1
              OR bool_or(opens_applications AND opens_redeterminations) THEN 'DUPLICATE_SECTION'
            WHEN least(applications_titles, redeterminations_titles) = 0 THEN 'MISSING_SECTION'
            WHEN count(DISTINCT processing_type) FILTER (is_header) < 2 THEN 'MISSING_HEADER'
            WHEN count(*) FILTER (role = 'detail') = 0 THEN 'NO_DETAIL'
            ELSE 'OK' END AS status
FROM report_lines
GROUP BY agency_id, source_file
