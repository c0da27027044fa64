-- uses: regional_caseload
WITH dated AS (
    SELECT *, max(report_month) OVER (PARTITION BY agency_id) AS end_month,
           month_key // 100 * 12 + month_key % 100 AS months, max(months) OVER (PARTITION BY agency_id) - months AS age
    FROM regional_caseload
)
SELECT agency_id, county_fips, end_month, sum(case_count) FILTER (age = 6)::BIGINT AS start_cases,
       sum(case_count) FILTER (age = 0)::BIGINT AS end_cases, (end_cases - start_cases) / start_cases AS growth_rate,
       row_number() OVER (PARTITION BY agency_id ORDER BY growth_rate DESC, county_fips) AS growth_rank
FROM dated
WHERE county_fips IS NOT NULL
GROUP BY agency_id, county_fips, end_month
HAVING start_cases > 0 AND end_cases IS NOT NULL
