-- uses: regional_caseload
SELECT agency_id, report_month, count(*) AS row_count, count(DISTINCT county_fips) AS county_count,
       sum(case_count)::BIGINT AS total_cases, sum(eligible_individual_count)::BIGINT AS total_individuals,
       sum(total_payments) AS total_payments,
       sum(total_payments)::DOUBLE / nullif(total_cases, 0) AS avg_payment_per_case
FROM regional_caseload
GROUP BY agency_id, report_month
