-- uses: regional_processing, orphan_caseload_facts, caseload_volume_anomaly, timeliness_rate_anomaly
WITH agencies AS (
    SELECT agency_id, '2024-12' AS report_month, '2024-12' AS reporting_month, count(DISTINCT county_name) AS listed
    FROM county_reference GROUP BY ALL
), checks(agency_id, check_name, observed, status) AS (
    SELECT agency_id, 'ELIGIBILITY_MONTH_ARRIVAL', count(loaded_at)::DOUBLE, if(count(loaded_at) = 0, 'FAIL', 'PASS')
    FROM agencies LEFT JOIN eligibility_staged USING (agency_id, report_month) GROUP BY agency_id
    UNION ALL
    SELECT agency_id, 'TIMELINESS_MONTH_ARRIVAL', count(loaded_at), if(count(loaded_at) = 0, 'FAIL', 'PASS')
    FROM agencies LEFT JOIN timeliness_staged USING (agency_id, reporting_month) GROUP BY agency_id
    UNION ALL
    SELECT agency_id, 'ELIGIBILITY_COUNTY_COMPLETENESS', count(DISTINCT county_name) AS found,
           if(found = listed, 'PASS', 'FAIL')
    FROM agencies LEFT JOIN eligibility_staged USING (agency_id, report_month) GROUP BY agency_id, listed
    UNION ALL
    SELECT agency_id, 'TIMELINESS_REGION_TYPE_COMPLETENESS',
           count(DISTINCT (region_code, processing_type)) FILTER (processing_type IS NOT NULL) AS pairs,
           if(pairs = 20 AND count(*) = 20, 'PASS', 'FAIL')
    FROM agencies LEFT JOIN regional_processing USING (agency_id, reporting_month) GROUP BY agency_id
    UNION ALL
    SELECT agency_id, 'CASELOAD_COUNTY_FK_INTEGRITY', coalesce(sum(orphan_rows), 0) AS orphans,
           if(orphans > 0, 'FAIL', 'PASS')
    FROM agencies LEFT JOIN orphan_caseload_facts USING (agency_id) GROUP BY agency_id
    UNION ALL
    SELECT agency_id, 'CASELOAD_VOLUME_ANOMALY', deviation, status
    FROM caseload_volume_anomaly WHERE reporting_month = '2024-12'
    UNION ALL
    SELECT agency_id, 'APPLICATION_TIMELINESS_ANOMALY', current_rate - baseline_rate, status
    FROM timeliness_rate_anomaly WHERE reporting_month = '2024-12' AND processing_type = 'Applications'
)
SELECT *, CASE status WHEN 'PASS' THEN 'INFO' WHEN 'WARN' THEN 'MEDIUM' ELSE 'HIGH' END AS severity FROM checks
