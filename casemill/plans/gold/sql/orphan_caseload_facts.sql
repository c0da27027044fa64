-- uses: caseload_facts, latest_county_edits
SELECT agency_id, county_fips, count(*) AS orphan_rows, min(report_month) AS first_month,
       max(report_month) AS last_month, sum(total_payments) AS total_payments
FROM caseload_facts JOIN latest_county_edits USING (agency_id, county_fips)
WHERE change_type = 'retire'
GROUP BY ALL
