-- uses: caseload_facts
SELECT agency_id, county_fips, report_month, source_file, case_count, eligible_individual_count, band_sum,
       count(*) OVER (PARTITION BY county_key, report_month) > 1 AS duplicate_grain,
       least(0, case_count, eligible_individual_count, eligible_under_5_count, eligible_5_17_count,
             eligible_18_59_count, eligible_60_64_count, eligible_65_plus_count, total_payments) < 0
           AS negative_measure,
       band_sum <> coalesce(eligible_individual_count, 0) AS age_mismatch
FROM caseload_facts
QUALIFY duplicate_grain OR negative_measure OR age_mismatch
