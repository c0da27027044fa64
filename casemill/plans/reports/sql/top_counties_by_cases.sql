-- uses: regional_caseload
SELECT agency_id, report_month,
       row_number() OVER (PARTITION BY agency_id, report_month ORDER BY sum(case_count) DESC, county_fips)::INTEGER
           AS case_rank,
       county_fips, min(county_name) AS county_name, sum(case_count)::BIGINT AS total_cases,
       total_cases / nullif(sum(total_cases) OVER (PARTITION BY agency_id, report_month), 0) AS case_share
FROM regional_caseload
WHERE county_fips IS NOT NULL AND case_count IS NOT NULL
GROUP BY agency_id, report_month, county_fips
QUALIFY case_rank <= 15
