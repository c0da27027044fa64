-- uses: month_names
WITH counted AS (
    SELECT 'eligibility' AS dataset, agency_id, source_file, report_month, count(*) AS row_count
    FROM eligibility_bronze GROUP BY ALL
    UNION ALL
    SELECT 'timeliness', agency_id, source_file, report_month, count(*) FROM timeliness_bronze GROUP BY ALL
), searched AS (
    SELECT *, nullif(regexp_extract(source_file, '(19|20)\d\d[-_](0[1-9]|1[0-2])'), '') AS in_digits,
           regexp_extract(lower(source_file), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\D*(\d{4})',
                          ['month', 'year']) AS in_words
    FROM counted
)
SELECT dataset, agency_id, source_file, report_month, row_count,
       coalesce(replace(in_digits, '_', '-'), in_words.year || '-' || digits) AS name_month,
       coalesce(report_month, name_month) AS resolved_month,
       CASE WHEN report_month IS NOT NULL THEN 'OWN' WHEN name_month IS NOT NULL THEN 'NAME' ELSE 'NONE' END
           AS month_origin
FROM searched LEFT JOIN month_names ON abbreviation = in_words.month
