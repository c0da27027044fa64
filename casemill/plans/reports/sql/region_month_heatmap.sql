-- uses: processing_facts
SELECT *
FROM (
    SELECT agency_id, year, region_code, 'rate_' || right(reporting_month, 2) AS heading,
           sum(timely_count) / nullif(sum(disposed_count), 0) AS rate
    FROM processing_facts
    WHERE processing_type = 'Applications'
    GROUP BY ALL
)
PIVOT (max(rate) FOR heading IN ('rate_01', 'rate_02', 'rate_03', 'rate_04', 'rate_05', 'rate_06',
                                 'rate_07', 'rate_08', 'rate_09', 'rate_10', 'rate_11', 'rate_12'))
