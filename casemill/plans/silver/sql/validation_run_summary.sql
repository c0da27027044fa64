-- uses: eligibility_validation_report, timeliness_validation_report
SELECT dataset, agency_id, row_count,
       count(*) FILTER (outcome = 'PASS')::INTEGER AS rules_passed,
       count(*) FILTER (outcome = 'FAIL')::INTEGER AS rules_failed,
       count(*) FILTER (outcome = 'WARNING')::INTEGER AS rules_warning,
       count(*) FILTER (outcome = 'PROFILE')::INTEGER AS rules_profile,
       CASE WHEN rules_failed > 0 THEN 'FAIL' ELSE 'PASS' END AS status
FROM (
    SELECT 'eligibility' AS dataset, agency_id, row_count, status AS outcome
    FROM eligibility_validation_report
    JOIN (SELECT agency_id, count(*) AS row_count FROM eligibility_staged GROUP BY ALL) USING (agency_id)
    UNION ALL
    SELECT 'timeliness', agency_id, row_count, status
    FROM timeliness_validation_report
    JOIN (SELECT agency_id, count(*) AS row_count FROM timeliness_staged GROUP BY ALL) USING (agency_id)
)
GROUP BY dataset, agency_id, row_count
