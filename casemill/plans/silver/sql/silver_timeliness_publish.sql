-- uses: timeliness_typed_rows, timeliness_workbook_structure
SELECT * EXCLUDE (conversion_error)
FROM timeliness_typed_rows
WHERE agency_id NOT IN (
    SELECT agency_id FROM timeliness_workbook_structure WHERE status <> 'OK'
    UNION ALL
    SELECT agency_id FROM timeliness_typed_rows
    WHERE conversion_error OR reporting_month IS NULL
       OR (disposed_count IS NULL OR timely_count IS NULL) AND upper(region_code) <> 'MEPD'
       OR disposed_count < 0 OR timely_count < 0 OR timely_count > disposed_count
       OR disposed_count > 0 AND abs(timely_count / nullif(disposed_count, 0) - source_percent) > 0.00005
    UNION ALL
    SELECT agency_id FROM timeliness_typed_rows
    GROUP BY agency_id, reporting_month, processing_type, region_code
    HAVING count(*) > 1
)
