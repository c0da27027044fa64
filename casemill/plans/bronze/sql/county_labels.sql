-- Listed county names, upper-cased and trimmed of any white space.
SELECT DISTINCT agency_id,
       upper(regexp_replace(county_name, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')) AS label,
       true AS is_listed
FROM county_reference
