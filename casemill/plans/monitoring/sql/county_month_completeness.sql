-- uses: expected_months
WITH listed AS (
    SELECT DISTINCT agency_id, reporting_month, upper(trim(county_name, ' ')) AS name, true AS is_expected
    FROM county_reference JOIN expected_months USING (agency_id)
), staged AS (
    SELECT *, report_month AS reporting_month, upper(trim(county_name, ' ')) AS name FROM eligibility_staged
), classes AS (
    SELECT agency_id, reporting_month,
           CASE WHEN is_expected IS NULL THEN 'unexpected'
                WHEN count(loaded_at) = 0 THEN 'missing'
                WHEN least(count(case_count), count(eligible_individual_count), count(total_payments)) < count(*)
                    THEN 'null'
                WHEN bool_and(case_count = 0) THEN 'zero'
                ELSE 'ok' END AS class
    FROM listed FULL JOIN staged USING (agency_id, reporting_month, name)
    WHERE name IS NOT NULL
    GROUP BY agency_id, reporting_month, name, is_expected
)
SELECT agency_id, reporting_month, count(*) FILTER (class <> 'unexpected') AS expected_counties,
       count(*) FILTER (class = 'missing') AS missing_counties, count(*) FILTER (class = 'null') AS null_counties,
       count(*) FILTER (class = 'zero') AS zero_counties, count(*) FILTER (class = 'ok') AS ok_counties,
       count(*) FILTER (class = 'unexpected') AS unexpected_counties,
       CASE WHEN missing_counties + null_counties > 0 THEN 'FAIL' ELSE 'PASS' END AS status
FROM expected_months LEFT JOIN classes USING (agency_id, reporting_month)
GROUP BY agency_id, reporting_month
