-- Bronze caseload rows with all text trimmed, and with the name as written and upper-cased.
SELECT *, upper(county_name) AS label
FROM (
    SELECT agency_id, source_file, row_idx,
           regexp_replace(COLUMNS('_month$|_name$|_count$|payment'), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'),
           eligibility_bronze.county_name AS written
    FROM eligibility_bronze
)
