-- The exact part of the caseload forecast: which rows it has, their baseline and the actual cases.
WITH months AS (
    SELECT agency_id, upper(trim(county_name, ' ')) AS county_match, report_month,
           last(case_count ORDER BY loaded_at, case_count) AS actual_cases
    FROM eligibility_staged
    WHERE case_count >= 0 AND county_name IS NOT NULL
    GROUP BY ALL
), wanted AS (
    SELECT agency_id, county_match, unnest(['2024-10', '2024-11', '2024-12']) AS report_month,
           avg(actual_cases) AS baseline_cases
    FROM months
    WHERE months.report_month IN ('2024-07', '2024-08', '2024-09')
    GROUP BY agency_id, county_match
)
SELECT * FROM wanted LEFT JOIN months USING (agency_id, county_match, report_month)
