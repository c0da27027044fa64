-- uses: regional_caseload
SELECT agency_id, report_month, count(*) AS row_count, count(DISTINCT county_fips) AS county_count,
       sum(case_count)::BIGINT AS total_cases, sum(eligible_individual_count)::BIGINT AS total_individuals,
       sum(total_payments) AS total_payments
FROM regional_caseload
WHERE upper(trim(county_name, ' ')) = 'VELMORA'
GROUP BY ALL
