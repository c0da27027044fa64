-- The staged processing rows that become facts.
SELECT *, CASE WHEN region_code = '02/09' THEN 12 ELSE try_cast(region_code AS INTEGER) END AS region_key,
       try_cast(replace(reporting_month, '-', '') AS INTEGER) AS month_key, month_key // 100 AS year
FROM timeliness_staged AS staged
WHERE regexp_full_match(reporting_month, '\d{4}-(0[1-9]|1[0-2])')
  AND (region_code = '02/09' OR regexp_full_match(region_code, '0[13-8]|1[01]') AND EXISTS (
      SELECT 1 FROM county_reference AS listed
      WHERE listed.agency_id = staged.agency_id AND listed.region_code = staged.region_code
  ))
