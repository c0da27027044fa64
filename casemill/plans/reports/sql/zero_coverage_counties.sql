WITH months AS (
    SELECT agency_id, upper(trim(county_name, ' ')) AS county_match, report_month,
           CASE WHEN count(case_count) = 0 THEN 'null' WHEN max(abs(case_count)) = 0 THEN 'zero' ELSE 'covered' END
               AS class
    FROM eligibility_staged
    WHERE regexp_full_match(report_month, '2024-(0[1-9]|1[0-2])')
    GROUP BY ALL
)
SELECT agency_id, county_match, count(*) FILTER (class = 'zero')::INTEGER AS zero_months,
       count(*) FILTER (class = 'null')::INTEGER AS null_months, (12 - count(class))::INTEGER AS missing_months,
       count(*) FILTER (class = 'covered')::INTEGER AS covered_months,
       CASE WHEN zero_months + covered_months = 0 THEN 'NO_DATA' WHEN covered_months = 0 THEN 'NONE' ELSE 'PARTIAL' END
           AS coverage
FROM (SELECT DISTINCT agency_id, upper(trim(county_name, ' ')) AS county_match FROM county_reference)
LEFT JOIN months USING (agency_id, county_match)
WHERE county_match IS NOT NULL
GROUP BY agency_id, county_match
HAVING zero_months > 0 OR covered_months = 0
