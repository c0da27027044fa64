-- Per agency and month, the usable staged rows less the current ones.
-- uses: latest_caseload, timeliness_month_replace
SELECT agency_id, reporting_month, sum(change)::BIGINT AS superseded_rows
FROM (
    SELECT agency_id, reporting_month, 1 AS change FROM timeliness_staged
    UNION ALL SELECT agency_id, report_month, 1 FROM eligibility_staged WHERE county_name IS NOT NULL
    UNION ALL SELECT agency_id, reporting_month, -1 FROM timeliness_month_replace
    UNION ALL SELECT agency_id, report_month, -1 FROM latest_caseload
)
GROUP BY ALL
HAVING min(change) < 0
