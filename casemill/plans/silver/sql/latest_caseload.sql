-- The last load of each county and month, with the time of the first.
SELECT agency_id, upper(trim(county_name, ' ')) AS county_match, report_month, COLUMNS('_count$|^total_payments$'),
       loaded_at, min(loaded_at) OVER (PARTITION BY agency_id, county_match, report_month) AS first_loaded_at
FROM eligibility_staged
WHERE county_name IS NOT NULL AND regexp_full_match(report_month, '\d{4}-(0[1-9]|1[0-2])')
QUALIFY row_number() OVER (
    PARTITION BY agency_id, county_match, report_month
    ORDER BY loaded_at DESC, case_count DESC NULLS LAST, eligible_individual_count DESC NULLS LAST,
             eligible_under_5_count DESC NULLS LAST, eligible_5_17_count DESC NULLS LAST,
             eligible_18_59_count DESC NULLS LAST, eligible_60_64_count DESC NULLS LAST,
             eligible_65_plus_count DESC NULLS LAST, total_payments DESC NULLS LAST
) = 1
