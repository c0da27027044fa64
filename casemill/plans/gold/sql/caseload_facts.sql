-- Staged caseload rows of a valid month, paired with the listed counties of their name.
-- uses: numbered_counties
SELECT listed.*, staged.* EXCLUDE (agency_id, county_name, avg_payment_per_case),
       try_cast(replace(report_month, '-', '') AS INTEGER) AS month_key,
       list_sum([0, eligible_under_5_count, eligible_5_17_count, eligible_18_59_count, eligible_60_64_count,
                 eligible_65_plus_count])::BIGINT AS band_sum
FROM eligibility_staged AS staged
JOIN numbered_counties AS listed
    ON listed.agency_id = staged.agency_id
   AND upper(trim(listed.county_name, ' ')) = upper(trim(staged.county_name, ' '))
WHERE regexp_full_match(report_month, '\d{4}-(0[1-9]|1[0-2])')
