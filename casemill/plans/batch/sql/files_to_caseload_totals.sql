-- The ingested rows stand in for the Bronze table.
-- uses: bronze_eligibility_ingest as eligibility_bronze, silver_eligibility_publish, numbered_counties
SELECT silver.agency_id, report_month, count(*) AS row_count, count(DISTINCT county_fips) AS county_count,
       sum(case_count)::BIGINT AS total_cases, sum(eligible_individual_count)::BIGINT AS total_individuals,
       sum(total_payments) AS total_payments,
       sum(total_payments)::DOUBLE / nullif(total_cases, 0) AS avg_payment_per_case
FROM silver_eligibility_publish AS silver
JOIN numbered_counties AS listed
    ON listed.agency_id = silver.agency_id
   AND upper(trim(listed.county_name, ' ')) = upper(trim(silver.county_name, ' '))
WHERE region_key IS NOT NULL
GROUP BY silver.agency_id, report_month
