-- Landed files with the month of their name, and whether ingestion opens them.
-- uses: month_names
SELECT landed_files.*, found.year || '-' || digits AS report_month,
       ends_with(file_name, '.csv') AND NOT starts_with(file_name, '~$') AS is_opened
FROM (
    SELECT *, regexp_extract(lower(file_name), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\D+(\d{4})',
                             ['month', 'year']) AS found
    FROM landed_files
) AS landed_files
LEFT JOIN month_names ON abbreviation = found.month
