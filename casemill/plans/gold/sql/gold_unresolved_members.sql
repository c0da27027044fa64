SELECT *, count(*) AS row_count
FROM (
    SELECT agency_id, 'eligibility' AS dataset, 'MONTH' AS dimension, report_month AS member FROM eligibility_staged
    WHERE regexp_full_match(report_month, '\d{4}-(0[1-9]|1[0-2])') IS NOT TRUE
    UNION ALL
    SELECT agency_id, 'timeliness', 'MONTH', reporting_month FROM timeliness_staged
    WHERE regexp_full_match(reporting_month, '\d{4}-(0[1-9]|1[0-2])') IS NOT TRUE
    UNION ALL
    SELECT agency_id, 'timeliness', 'REGION', region_code
    FROM timeliness_staged ANTI JOIN county_reference USING (agency_id, region_code)
    WHERE regexp_full_match(region_code, '0[13-8]|1[01]')
    UNION ALL
    SELECT agency_id, 'eligibility', 'COUNTY', county_name
    FROM eligibility_staged AS staged
    ANTI JOIN county_reference AS listed
        ON listed.agency_id = staged.agency_id
       AND upper(trim(listed.county_name, ' ')) = upper(trim(staged.county_name, ' '))
)
GROUP BY ALL
