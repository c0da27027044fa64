-- uses: regional_caseload, gold_dim_month
SELECT agency_id, county_key, month_key, region_key, county_fips, county_name, region_code,
       'Region ' || region_code AS region_name, gold_dim_month.* EXCLUDE (month_key), COLUMNS('_count$'),
       total_payments, total_payments::DOUBLE / nullif(case_count, 0) AS avg_payment_per_case
FROM regional_caseload JOIN gold_dim_month USING (month_key)
