SELECT 'eligibility' AS dataset, agency_id, source_file, count(*) AS row_count,
       count(DISTINCT report_month) AS month_count, sum(case_count)::BIGINT AS volume,
       sum(total_payments) AS total_payments,
       sum(try_cast(avg_payment_per_case::VARCHAR AS DECIMAL(18, 2))) AS average_checksum
FROM eligibility_staged
GROUP BY ALL
UNION ALL
SELECT 'timeliness', agency_id, source_file, count(*), count(DISTINCT reporting_month), sum(disposed_count)::BIGINT,
       NULL, NULL
FROM timeliness_staged
GROUP BY ALL
