-- uses: trimmed_caseload
WITH titled AS (
    SELECT * EXCLUDE (written, label) REPLACE (
        CASE WHEN county_name <> '' THEN
            array_to_string([upper(run[1]) || lower(run[2:])
                             FOR run IN regexp_extract_all(county_name, '\pL+|\PL+')], '')
        ELSE county_name END AS county_name,
        translate(total_payments, '$,', '') AS total_payments,
        translate(avg_payment_per_case, '$,', '') AS avg_payment_per_case)
    FROM trimmed_caseload
)
SELECT titled.* REPLACE (coalesce(defects.to_name, cases.to_name, county_name) AS county_name)
FROM titled
LEFT JOIN name_corrections AS cases
    ON cases.kind = 'case' AND cases.agency_id = titled.agency_id AND cases.from_name = county_name
LEFT JOIN name_corrections AS defects
    ON defects.kind = 'defect' AND defects.agency_id = titled.agency_id
   AND defects.from_name = coalesce(cases.to_name, county_name)
